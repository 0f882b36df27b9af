"""Tests for reading and writing TSV post files. The malformed files are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.errors import AnalysisException

from postlens.jobs.ingest import load_files, get_record_statuses
from postlens.schema import POST_COLUMNS, POSTS_SCHEMA
from postlens.sources import post_files
from postlens.sources.records import assemble_records
from tests.awkward import FILE_NAMES, NOISE_TOKENS
from tests.line_reader import recover_records
from tests.support import create_df, rows

HEADER = "\t".join(post_files.HEADER_TO_COLUMN)


def read(spark, input_dir, recover=False, **limits):
    records_df = assemble_records(
        post_files.scan_lines(spark.read, str(input_dir)), recover=recover, **limits
    )
    return post_files.parse_records(records_df, recover=recover)


def collect_texts(records_df):
    return rows(
        records_df.filter("record_no > 0").select("record_no", "post_text", "reason")
    )


@pytest.mark.parametrize(
    ("chunk_lines", "block_bytes"), [(1, 1 << 20), (3, 700), (1_000, 150)]
)
def test_parsing_is_independent_of_file_split_boundaries(
    spark, set_conf, tmp_path, chunk_lines, block_bytes
):
    set_conf("spark.sql.files.maxPartitionBytes", block_bytes)
    set_conf("spark.sql.files.openCostInBytes", 1)
    rng, expected = random.Random(chunk_lines), []

    def make_field():
        if rng.random() < 0.5:
            return (
                '"'
                + "".join(
                    rng.choices(['""', "\n", "\n", "\t", "a"], k=rng.randrange(6))
                )
                + '"'
            )
        return rng.choice(["", "b", 'b"', 'b""c"', "\\"])

    for name in ("one.tsv", "two.tsv"):
        body = "".join(
            rng.choice(
                [
                    "\n",
                    *[f"{i}\t{make_field()}\t\t{make_field()}\t{make_field()}\n"] * 5,
                ]
            )
            for i in range(120)
        )
        (tmp_path / name).write_text(f'a header with "an open quote\t"\n{body}')
        parsed = filter(
            None, csv.reader(io.StringIO(body), delimiter="\t", strict=True)
        )
        expected += [
            (name, n, int(r[0]), r[1] or None, r[3] or None, r[4] or None)
            for n, r in enumerate(parsed, 1)
        ]
    posts_df = post_files.get_accepted_records(
        read(spark, tmp_path, chunk_lines=chunk_lines)
    )
    assert (
        rows(
            posts_df.select(
                "file_name",
                "record_no",
                "post_id",
                "post_text",
                "image_ids",
                "username",
            )
        )
        == expected
    )


def test_malformed_records_get_expected_rejection_reasons(spark, tmp_path):
    cases = {
        "9223372036854775807\tNA\t-9223372036854775808": ("NA", None),
        '\t"Wow" big': ('"Wow" big', None),
        "x\ta\ty\t\t\t\t\t": ("a", "too_many_fields"),
        "9223372036854775808\tb\ty": ("b", "bad_post_id"),
        " 1\tc": ("c", "bad_post_id"),
        " ": (None, "bad_post_id"),
        HEADER: ("tweetText", "bad_post_id"),
        "1\td\t2.0": ("d", "bad_user_id"),
        '1\t"never closed': (None, "unclosed_quote"),
        "2\te": ("e", None),
    }
    (tmp_path / "faults.tsv").write_text("\n".join([HEADER, *cases]))
    records_df = read(spark, tmp_path)
    assert collect_texts(records_df) == [
        (n, *outcome) for n, outcome in enumerate(cases.values(), 1)
    ]
    assert [
        row[-1] for row in rows(post_files.get_rejected_records(records_df))
    ] == list(cases)[2:-1]


@pytest.mark.parametrize(("chunk_lines", "block_bytes"), [(2, 1 << 20), (1_000, 900)])
def test_recovery_matches_reference_parser(
    spark, set_conf, tmp_path, chunk_lines, block_bytes
):
    set_conf("spark.sql.files.maxPartitionBytes", block_bytes)
    set_conf("spark.sql.files.openCostInBytes", 1)
    rng, expected = random.Random(chunk_lines), []
    for name, prefixes in {
        "ids.tsv": ["1234567890\t", "123456789\t", ""],
        "no ids.tsv": ["7\t", "7\t", ""],
    }.items():
        fragments = ['"', '"', '""', "\t", "\t", "a", "5", "\r"]
        lines = [
            rng.choice(prefixes) + "".join(rng.choices(fragments, k=rng.randrange(5)))
            for _ in range(500)
        ]
        lines += ['7\t"open', *["7\tplain"] * 20, '7\t""x']
        (tmp_path / name).write_bytes("\n".join(lines).encode())
        expected += [(name, *record) for record in recover_records(lines)]
    records_df = read(spark, tmp_path, recover=True, chunk_lines=chunk_lines).filter(
        "record_no > 0"
    )
    value_exprs = (f"if(reason IS NULL, {name}, NULL)" for name in POST_COLUMNS)
    assert (
        rows(
            records_df.selectExpr(
                "file_name", "record_no", "nvl(reason, 'loaded')", *value_exprs
            )
        )
        == expected
    )


def test_unclosed_quote_quarantines_one_record_with_its_raw_line(spark, tmp_path):
    lines = [
        '1000000001\t"stray',
        '1000000002\t"Wow" big\r',
        '1000000003\t"two\r',
        'lines"\t5\r',
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.tsv").write_bytes("\n".join([HEADER, *lines]).encode())
    loaded = load_files(
        spark, str(tmp_path / "inbox"), str(tmp_path / "output"), recover=True
    )
    actual = rows(
        get_record_statuses(loaded).select(
            "record_no", "status", "post_text", "user_id"
        )
    )
    assert actual == [
        (1, "unclosed_quote", None, None),
        (2, "loaded", "Wow big", None),
        (3, "loaded", "two\nlines", 5),
    ]
    assert rows(loaded.read("quarantine")) == [
        ("a.tsv", 1, 0, "unclosed_quote", lines[0])
    ]


def test_quoted_field_can_contain_record_like_line_without_recovery(spark, tmp_path):
    (tmp_path / "a.tsv").write_text(
        "\n".join([HEADER, '1\t"a', '1000000002\tb"', '3\t"open', "", "4\tc", "5\td"])
    )
    expected = [
        (1, "a\n1000000002\tb", None),
        (2, None, "unclosed_quote"),
        (3, "c", None),
        (4, "d", None),
    ]
    assert collect_texts(read(spark, tmp_path, chunk_lines=2)) == expected


def test_quarantines_every_line_of_oversized_record(spark, tmp_path):
    lines = ['1\t"start', *(f"swallowed {n}\r" for n in range(50)), "", 'end"']
    (tmp_path / "runaway.tsv").write_text("\n".join([HEADER, "", *lines, '2\t"a\nb"']))
    records_df = read(spark, tmp_path, chunk_lines=7, max_record_bytes=100)
    quarantine_df = post_files.get_rejected_records(records_df)
    assert rows(quarantine_df) == [
        ("runaway.tsv", 1, n, "oversized_record", line) for n, line in enumerate(lines)
    ]
    assert rows(post_files.summarize_rejections(quarantine_df)) == [
        ("runaway.tsv", 1, "oversized_record")
    ]
    assert collect_texts(records_df)[-1] == (2, "a\nb", None)


def test_reads_gzip_file_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a+b c.tsv.gz").write_bytes(
        gzip.compress(f'{HEADER}\r\n1\t"x\r\ny"\r\n\r\n2\tz\r\n'.encode())
    )
    records_df = read(spark, tmp_path)
    assert collect_texts(records_df) == [(1, "x\r\ny", None), (2, "z", None)]
    assert records_df.first().file_name == "a+b c.tsv.gz"


def test_restore_preserves_file_names(spark, corpus, tmp_path):
    post_files.restore_files(corpus.table("post_lines"), str(tmp_path))
    files = post_files.list_files(spark, str(tmp_path))
    assert list(files) == sorted(FILE_NAMES)
    for name, paths in files.items():
        assert rows(
            post_files.scan_lines(spark.read, paths).select("file_name").distinct()
        ) == [(name,)]


def test_export_round_trip_preserves_values_and_order(spark, tmp_path):
    rng = random.Random(3)

    def make_text():
        return (
            "".join(
                rng.choices(NOISE_TOKENS + ("\\", '\\"', '"\n'), k=rng.randrange(4))
            )
            or None
        )

    posts = [
        (
            rng.randrange(-(2**63), 2**63),
            make_text(),
            None,
            make_text(),
            make_text(),
            make_text(),
            make_text(),
        )
        for _ in range(1_500)
    ]
    posts.append((None,) * 7)
    input_rows = [(7 * n - 100, *post) for n, post in enumerate(posts)]
    export_dir = tmp_path / "export"
    post_files.write_posts(
        create_df(spark, POSTS_SCHEMA.toDDL(), rng.sample(input_rows, len(input_rows))),
        str(export_dir),
        20_000,
    )
    part_files = list(export_dir.glob("part-*"))
    assert len(part_files) > 1 and all(
        path.read_bytes().startswith(f"{HEADER}\n".encode()) for path in part_files
    )
    assert rows(post_files.number_in_file_order(read(spark, export_dir))) == [
        (n, *post) for n, post in enumerate(posts)
    ]


def test_export_fails_if_output_dir_exists(corpus, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        post_files.write_posts(corpus.train, str(tmp_path))
