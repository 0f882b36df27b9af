"""Test the relational BPE encoder against tiktoken, and the encode/decode round trip."""

import base64
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken

from postlens.errors import InputError
from postlens.llm.batches import BoundedCache
from postlens.llm.byte_bpe import MAX_RECURSIVE_BYTES, decode, encode, read_ranks
from postlens.llm.queries import RANKS, byte_bpe_round_trip
from postlens.llm.tables import resolve_tokenizer_path
from postlens.llm.word_split import SPLIT_PATTERN
from tests.llm.brute_force import sha256
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import create_df, read_records, rows


def _reference_packed_ids(path, texts):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(path),
        special_tokens={},
    )
    return [
        np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()
        for text in texts
    ]


def _word(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.mark.parametrize("name", [RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    boundary_words = [
        _word(n, "etaoinshr", MAX_RECURSIVE_BYTES + n) for n in range(-2, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_words,
        _word(0, "abcdeé語", 50_000),
        random_text(0, 200_000),
        "=" * 127,
    ]
    encoded = collect_sorted_by_id(
        encode(
            with_clashing_columns(make_documents(spark, texts)),
            resolve_tokenizer_path(name),
            verify=True,
        )
    )
    assert [row.token_ids for row in encoded] == _reference_packed_ids(
        resolve_tokenizer_path(name), texts
    )
    assert [row.decoded.decode() for row in encoded] == [text or "" for text in texts]
    assert all(
        4 * row.n_tokens == len(row.token_ids) and row.words == "mine"
        for row in encoded
    )


def test_pretokenization_matches_tiktoken_across_unicode_versions(spark):
    code_points = [*range(0, 0xD800, 7), *range(0xE000, 0x40000, 7)]
    texts = [
        "".join(f"{chr(cp)}'s 1{chr(cp)} " for cp in code_points[offset::8])
        for offset in range(8)
    ]
    encoded = collect_sorted_by_id(
        encode(make_documents(spark, texts), resolve_tokenizer_path(RANKS))
    )
    assert [row.token_ids for row in encoded] == _reference_packed_ids(
        resolve_tokenizer_path(RANKS), texts
    )


def test_encode_respects_arbitrary_merge_ranks(spark, tmp_path):
    tokens = [
        "".join(letters).encode()
        for length in (2, 3, 4, 5)
        for letters in product("ab", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + random.Random(0).sample(
        tokens, 35
    )
    path = tmp_path / "shuffled.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    texts = [
        _word(seed, "aab", 1 + seed % 12 + 200 * (seed % 10 == 0))
        for seed in range(400)
    ]
    assert [
        row.token_ids
        for row in collect_sorted_by_id(encode(make_documents(spark, texts), path))
    ] == _reference_packed_ids(path, texts)


def test_decode_handles_null_empty_and_invalid_ids(spark):
    (valid_ids,) = _reference_packed_ids(resolve_tokenizer_path(RANKS), ["hi there"])
    packed = [
        valid_ids,
        None,
        b"",
        valid_ids + b"\x01",
        np.array([2**32 - 1], "<u4").tobytes() + valid_ids,
    ]
    decoded_df = decode(
        create_df(spark, "doc_id long, token_ids binary", enumerate(packed)),
        resolve_tokenizer_path(RANKS),
    )
    assert [row.decoded.decode() for row in collect_sorted_by_id(decoded_df)] == [
        "hi there",
        "",
        "",
        "hi there",
        "\ufffdhi there",
    ]


def test_handles_empty_input_and_rejects_incomplete_byte_vocabulary(spark, tmp_path):
    assert rows(encode(make_documents(spark, []), resolve_tokenizer_path(RANKS))) == []
    assert rows(
        encode(
            make_documents(spark, [None]), resolve_tokenizer_path(RANKS), verify=True
        )
    ) == [(0, None, b"", 0, b"")]
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(InputError, match="byte-level"):
        read_ranks(tmp_path / "ranks")


def test_cache_returns_correct_results_after_eviction():
    cache = BoundedCache(pc.utf8_upper, max_bytes=500)
    for seed in range(20):
        words = random_text(seed, 50, 200).split()
        assert cache(pa.array(words, pa.large_string())).to_pylist() == [
            word.upper() for word in words
        ]


def test_cache_reuses_entries_from_shared_store():
    store, cache_misses = {}, []

    def upper(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_upper(words)

    for words in ([], ["a", "b", "a"], ["c", "b"], [], ["a", "c"]):
        result = BoundedCache(upper, store=store)(pa.array(words, pa.large_string()))
        assert result.to_pylist() == [word.upper() for word in words]
    assert cache_misses == ["a", "b", "c"]


def test_round_trip_query_matches_reference(spark, sample):
    records = read_records(sample, "documents")
    packed = _reference_packed_ids(
        resolve_tokenizer_path(RANKS), [row["text"] for row in records]
    )
    expected = [
        (row["doc_id"], len(ids) // 4, sha256(ids), sha256(row["text"]))
        for row, ids in zip(records, packed)
    ]
    assert rows(byte_bpe_round_trip(spark, sample)) == sorted(expected)
