"""Tests for exactly-once file ingestion across failures and reruns."""

import pytest

from postlens.errors import StoreError
from postlens.jobs import ingest
from postlens.schema import POSTS_SCHEMA
from postlens.sources import post_files
from postlens.sources.store import Store
from tests.support import create_df, rows, stopped_before_commit

EXISTING_POSTS = [
    (1, 10, "old http://t.example/1", None, None, None, None, "humor"),
    (2, 10, "old http://t.example/2", None, None, None, None, "real"),
    (3, 11, None, 7, None, None, None, "real"),
    (4, None, "no id", None, None, None, None, "real"),
]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def write_post_file(inbox, name, *records):
    (inbox / name).write_text(
        "\n".join(["\t".join(post_files.HEADER_TO_COLUMN), *records]) + "\n"
    )


def test_each_file_is_loaded_once(spark, inbox, output):
    def load():
        snapshot = ingest.load_files(spark, str(inbox), output)
        return snapshot.version, rows(
            snapshot.read("posts").select("file_name", "record_no", "post_id")
        )

    assert load() == (1, [])
    write_post_file(inbox, "a[1].tsv", "1\tx", "bad\ty", "1\tx\t\t\t\t\thumor")
    write_post_file(inbox, "empty.tsv")
    first_batch = [("a[1].tsv", 1, 1), ("a[1].tsv", 3, 1)]
    assert load() == load() == (2, first_batch)
    write_post_file(inbox, "b.tsv", "2")
    with stopped_before_commit():
        load()
    assert load() == (3, [*first_batch, ("b.tsv", 1, 2)])
    store = Store(spark, output)
    assert rows(store.read("quarantine")) == [
        ("a[1].tsv", 2, 0, "bad_post_id", "bad\ty")
    ]
    expected_counts = [
        ("a[1].tsv", 3, 2, 1, 1),
        ("b.tsv", 1, 1, 0, 0),
        ("empty.tsv", 0, 0, 0, 0),
    ]
    assert rows(store.read("files")) == [
        (*file_counts, [], [], []) for file_counts in expected_counts
    ]


@pytest.mark.parametrize("by_header", [False, True])
def test_files_table_records_header_mismatches(spark, inbox, output, by_header):
    header = "\ufefftweetId\tlabel\tnote\timageId(s)\ttweetText"
    (inbox / "other.tsv").write_bytes(f"{header}\r\n1\treal\t2\ti\tt\r\n".encode())
    (inbox / "short.tsv").write_text('tweetId\ttweetText\n3\t"two\nlines"\n')
    snapshot = ingest.load_files(spark, str(inbox), output, by_header=by_header)
    assert [row[5:] for row in rows(snapshot.read("files"))] == [
        (["userId", "username", "timestamp"], ["note"], ["label", "tweetText"]),
        (["userId", "imageId(s)", "username", "timestamp", "label"], [], []),
    ]
    posts = rows(
        snapshot.read("posts").select("post_id", "post_text", "user_id", "label")
    )
    if by_header:
        quarantined_records = [
            (0, 0, "missing_column", "tweetId\ttweetText"),
            (1, 0, "missing_column", '3\t"two\nlines"'),
        ]
        assert posts == [(1, "t", None, "real")]
        assert rows(snapshot.read("quarantine")) == [
            ("short.tsv", *record) for record in quarantined_records
        ]
    else:
        assert posts == [(1, "real", 2, None), (3, "two\nlines", None, None)]


def test_merge_inserts_new_texts_and_increments_duplicate_counts(spark, inbox, output):
    ingest.start_examples(
        create_df(spark, POSTS_SCHEMA.toDDL(), EXISTING_POSTS), output
    )
    initial_rows = rows(Store(spark, output).read("examples"))
    write_post_file(
        inbox,
        "a.tsv",
        "20\told http://t.example/3\t\t\t\t\treal",
        "21\tnew\t\t\t\t\thumor",
        "22",
    )
    write_post_file(inbox, "b.tsv", "23\tnew\t\t\t\t\treal")
    with stopped_before_commit():
        ingest.merge_examples(spark, str(inbox), output)
    assert rows(Store(spark, output).read("examples")) == initial_rows
    ingest.merge_examples(spark, str(inbox), output, max_files=1)
    for _ in range(2):
        assert rows(ingest.merge_examples(spark, str(inbox), output)) == [
            ("a.tsv", 2, 21, "new", "fake", 2),
            ("train_posts", 1, 10, "old ", "fake", 3),
            ("train_posts", 3, 11, None, "real", 2),
            ("train_posts", 4, None, "no id", "real", 1),
        ]
    assert (
        spark.read.parquet(
            Store(spark, output).snapshot().folders("examples")[-1]
        ).count()
        == 1
    )


def test_upsert_replaces_whole_rows(spark, inbox, output):
    def upsert():
        return rows(
            ingest.upsert_posts(spark, str(inbox), output).select(
                "post_id", "post_text", "label", "status"
            )
        )

    ingest.start_current_posts(
        create_df(spark, POSTS_SCHEMA.toDDL(), EXISTING_POSTS), output
    )
    records = (
        "12\tsuperseded",
        "10\tcorrected",
        "11\t\t7\t\t\t\treal",
        "\tignored",
        "12\tlast",
    )
    write_post_file(inbox, "a.tsv", *records)
    with stopped_before_commit():
        upsert()
    assert Store(spark, output).read("current_posts").count() == 2
    expected = [
        (10, "corrected", None, "updated"),
        (11, None, "real", "unchanged"),
        (12, "last", None, "inserted"),
    ]
    assert upsert() == upsert() == expected
    write_post_file(inbox, "a again.tsv", *records)
    assert upsert() == expected


@pytest.mark.parametrize("files_per_run", [1, 3])
def test_upsert_status_is_relative_to_initial_table(
    spark, inbox, output, files_per_run
):
    ingest.start_current_posts(
        create_df(spark, POSTS_SCHEMA.toDDL(), EXISTING_POSTS), output
    )
    write_post_file(
        inbox, "a.tsv", "10\tcorrected", "11\tchanged for a while", "12\tnew"
    )
    write_post_file(inbox, "b.tsv", "11\t\t7\t\t\t\treal", "12\tnewer")
    write_post_file(inbox, "c.tsv", "13\tlast")
    for _ in range(3 // files_per_run):
        posts_df = ingest.upsert_posts(
            spark, str(inbox), output, max_files=files_per_run
        )
    assert rows(posts_df.select("post_id", "post_text", "status")) == [
        (10, "corrected", "updated"),
        (11, None, "unchanged"),
        (12, "newer", "inserted"),
        (13, "last", "inserted"),
    ]


def test_table_must_be_initialized_exactly_once(spark, inbox, output):
    with pytest.raises(StoreError, match="no completely written table"):
        ingest.merge_examples(spark, str(inbox), output)
    ingest.start_examples(
        create_df(spark, POSTS_SCHEMA.toDDL(), EXISTING_POSTS), output
    )
    with pytest.raises(StoreError, match="already holds"):
        ingest.start_examples(
            create_df(spark, POSTS_SCHEMA.toDDL(), EXISTING_POSTS), output
        )
