"""Tests for chunked token counting, checked against the tokenizer libraries' full-text counts."""

import json
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postlens.errors import InputError
from postlens.llm import token_counts
from postlens.llm.queries import token_counts as token_counts_query
from postlens.llm.tables import resolve_tokenizer_path
from postlens.llm.token_counts import count_tokens
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import read_records, rows

BYTE_BPE_FILE = "byte_bpe_50k.json"
FRAGMENTS = [
    "so",
    " the",
    " ",
    "   ",
    "\n",
    "'ll",
    "'",
    "é",
    "😀",
    "日本",
    "12",
    "!?",
    "<|endoftext|>",
    "<|",
    "\xa0",
]


def _reference_token_counts(name, texts):
    path = str(resolve_tokenizer_path(name))
    if name.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=path).encode(
                    [text or "" for text in texts]
                ),
            )
        )
    tokenizer = Tokenizer.from_file(path)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def _random_texts(n_fragments):
    return [
        "".join(random.Random(seed).choices(FRAGMENTS, k=n_fragments))
        for seed in range(60)
    ]


@pytest.mark.parametrize(
    "name", [BYTE_BPE_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_full_text_for_any_chunk_boundary(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *_random_texts(20),
        *_random_texts(600),
        *(random_text(0, 80)[:length] for length in range(190, 330)),
    ]
    counts_df = count_tokens(
        make_documents(spark, texts),
        resolve_tokenizer_path(name),
        chunk_chars=200,
        overlap_chars=64,
    )
    assert [
        row.n_tokens for row in collect_sorted_by_id(counts_df)
    ] == _reference_token_counts(name, texts)


def test_counts_match_full_text_with_add_prefix_space(spark, tmp_path):
    config = json.loads(resolve_tokenizer_path(BYTE_BPE_FILE).read_bytes())
    path = tmp_path / "prefixed.json"
    config["pre_tokenizer"]["add_prefix_space"] = True
    path.write_text(json.dumps(config))
    texts = [
        "one\ntwo, three.\nfour",
        *EDGE_CASE_TEXTS,
        *_random_texts(20),
        *_random_texts(600),
    ]
    counts_df = count_tokens(
        make_documents(spark, texts), path, chunk_chars=200, overlap_chars=64
    )
    tokenizer = Tokenizer.from_file(str(path))
    expected = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    assert [row.n_tokens for row in collect_sorted_by_id(counts_df)] == expected


@pytest.mark.parametrize(
    ("word_chars", "wanted"),
    [
        (0, []),
        (300, [(512, [(0, 1)])]),
        (2_300, [(512, [(0, 3)])]),
        (900, [(512, [(0, 1)]), (4_096, [(0, 1)])]),
    ],
)
def test_overlap_widens_only_at_chunk_boundaries_that_fail_to_splice(
    spark, monkeypatch, word_chars, wanted
):
    splice_calls = []
    original_splice = token_counts._splice_bridges

    def record_splice(bridges_df, *args):
        splice_calls.append((args[-1], rows(bridges_df.select("first", "last"))))
        return original_splice(bridges_df, *args)

    monkeypatch.setattr(token_counts, "_splice_bridges", record_splice)
    text = random_text(1, 3000)[:900] + "x" * word_chars + random_text(2, 3000)
    counts_df = count_tokens(
        make_documents(spark, [text]),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        chunk_chars=1000,
        overlap_chars=64,
    )
    assert [counts_df.first().n_tokens] == _reference_token_counts(
        BYTE_BPE_FILE, [text]
    ) and splice_calls == wanted


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "piece_bpe_32k.model"])
def test_counts_match_full_text_with_many_bridged_boundaries(spark, name):
    segments = [
        random_text(4, 60),
        "x" * 150,
        "ab" * 400,
        " " * 700,
        "7" * 260,
        "日本" * 90,
        "<|endoftext|>" * 20,
    ]
    texts = ["".join(random.Random(seed).choices(segments, k=40)) for seed in range(20)]
    counts_df = count_tokens(
        make_documents(spark, texts),
        resolve_tokenizer_path(name),
        chunk_chars=200,
        overlap_chars=64,
    )
    assert [
        row.n_tokens for row in collect_sorted_by_id(counts_df)
    ] == _reference_token_counts(name, texts)


def test_preserves_columns_for_large_and_duplicate_rows(spark, either_join):
    texts = [random_text(3, 100_000), "short", None]
    docs_df = with_clashing_columns(make_documents(spark, texts))
    results = collect_sorted_by_id(
        count_tokens(docs_df.union(docs_df), resolve_tokenizer_path(BYTE_BPE_FILE))
    )
    assert [row.n_tokens for row in results[::2]] == _reference_token_counts(
        BYTE_BPE_FILE, texts
    )
    assert results[::2] == results[1::2] and results[0].digest == "mine"


def test_handles_empty_input_and_rejects_unknown_tokenizer_format(spark):
    assert (
        rows(
            count_tokens(
                make_documents(spark, []), resolve_tokenizer_path(BYTE_BPE_FILE)
            )
        )
        == []
    )
    with pytest.raises(InputError, match="neither"):
        count_tokens(make_documents(spark, []), "vocabulary.txt")


def test_query_matches_reference_counts(spark, sample):
    records = read_records(sample, "documents")
    counts = _reference_token_counts(BYTE_BPE_FILE, [row["text"] for row in records])
    expected = [
        (row["doc_id"], len(row["text"].encode()), n, n > 1024)
        for row, n in zip(records, counts, strict=True)
    ]
    assert rows(token_counts_query(spark, sample)) == sorted(expected)
