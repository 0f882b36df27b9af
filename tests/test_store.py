"""Tests that the output store commits atomically and without data loss."""

from pathlib import Path

import pytest

from postlens.errors import StoreError
from postlens.sources import store as store_module
from postlens.sources.store import Store
from tests.support import create_df, rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def pairs(spark):
    return lambda *data: create_df(spark, "key string, value int", data)


def test_replace_overwrites_and_append_adds_rows(store, pairs):
    with store.commit() as commit:
        commit.replace("latest", pairs(("a", 1)))
        commit.append("log", pairs(("a", 1)))
    previous_snapshot = store.snapshot()
    with store.commit() as commit:
        commit.replace("latest", pairs(("b", 2)))
        commit.append("log", pairs(("a", 1)))
    assert rows(store.read("latest")) == [("b", 2)]
    assert rows(store.read("log")) == [("a", 1), ("a", 1)]
    assert rows(previous_snapshot.read("latest")) == [("a", 1)]
    assert store.superseded_folders() == previous_snapshot.folders("latest")


def test_upserts_keep_one_row_per_key_through_compaction(store, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    expected = {}
    for value, keys in enumerate(
        [("a", "b", None), ("b", "c"), (None, "b"), (), ("a", "")]
    ):
        expected |= dict.fromkeys(keys, value)
        with store.commit() as commit:
            commit.upsert("table", pairs(*((key, value) for key in keys)), keys=["key"])
        actual = rows(store.read("table"))
        assert dict(actual) == expected and len(actual) == len(expected)
        assert len(store.snapshot().folders("table")) <= 3
    assert rows(
        store.snapshot().rows_for("table", pairs((None, 0), ("c", 0), ("x", 0)))
    ) == [(None, 2), ("c", 1)]


def test_small_lookup_prunes_buckets_and_shuffles_only_matching_rows(
    spark, store, set_conf
):
    def make_df(start, step, value):
        return spark.range(start, 40_000, step).selectExpr(
            "nullif(string(id), '0') AS key", f"{value} AS value"
        )

    def sum_metric(plan, metric_name):
        metric = plan.metrics().get(metric_name)
        children = (plan.children().apply(i) for i in range(plan.children().size()))
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            sum_metric(child, metric_name) for child in children
        )

    set_conf(store_module.BUCKET_BYTES_SETTING, 10_000)
    for updates_df in (
        make_df(0, 1, 1),
        make_df(1, 2, 2),
        make_df(7, 40_000, 3).coalesce(1),
    ):
        with store.commit() as commit:
            commit.upsert("table", updates_df, keys=["key"])
    assert rows(store.read("table").groupBy("value").count()) == [
        (1, 20_000),
        (2, 19_999),
        (3, 1),
    ]

    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", False)
    matched_df = store.snapshot().rows_for(
        "table", create_df(spark, "key string", zip([None, "5", "7", "absent"]))
    )
    assert rows(matched_df) == [(None, 1), ("5", 2), ("7", 3)]
    plan = matched_df._jdf.queryExecution().executedPlan()
    assert sum_metric(plan, "numFiles") <= 9 < len(store.read("table").inputFiles()) / 4
    assert sum_metric(plan, "shuffleRecordsWritten") <= 6


def test_large_bucket_writes_are_balanced_across_tasks(
    spark, store, set_conf, monkeypatch
):
    set_conf(store_module.BUCKET_BYTES_SETTING, 1_000_000)
    monkeypatch.setattr(store_module, "WRITER_BYTES", 125_000, raising=False)
    with store.commit() as commit:
        commit.upsert(
            "table",
            spark.range(40_000).selectExpr("id AS key", "md5(string(id)) AS value"),
            keys=["key"],
        )
    writer_expr = "regexp_extract(input_file_name(), 'part-([0-9]+)') AS writer"
    row_counts = [
        count
        for _, count in rows(
            store.read("table").selectExpr(writer_expr).groupBy("writer").count()
        )
    ]
    assert sum(row_counts) == 40_000 and max(row_counts) < 4_000
    assert (
        store.snapshot()
        .rows_for("table", spark.range(0, 50_000, 10_000).toDF("key"))
        .count()
        == 4
    )


def test_small_appends_are_compacted_without_rewriting_large_table(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    oldest_dirs = set()
    for n_rows in (100_000, 1, 1, 1, 1, 1):
        with store.commit() as commit:
            commit.append("log", spark.range(n_rows))
        oldest_dirs.add(commit.folders("log")[0])
    assert len(oldest_dirs) == 1 and len(commit.folders("log")) <= 3
    assert (store.snapshot().version, store.read("log").count()) == (6, 100_005)


def test_failed_commit_leaves_store_unchanged(store, pairs):
    with store.commit() as commit:
        commit.replace("table", pairs(("a", 1)))
    with pytest.raises(KeyboardInterrupt), store.commit() as commit:
        commit.replace("table", pairs(("b", 2)))
        commit.replace("other", pairs())
        commit.notes["done"] = True
        raise KeyboardInterrupt
    assert rows(store.read("table")) == [("a", 1)]
    assert store.snapshot().notes == {}
    with pytest.raises(StoreError, match="no completely written table 'other'"):
        store.read("other")


def test_concurrent_write_conflict_rejects_later_commit(store, pairs):
    with pytest.raises(
        StoreError, match="another writer"
    ), store.commit() as slow_commit:
        slow_commit.replace("table", pairs(("slower", 1)))
        with store.commit() as fast_commit:
            fast_commit.replace("table", pairs(("faster", 1)))
    assert rows(store.read("table")) == [("faster", 1)]


def test_append_rejects_schema_mismatch(spark, store, pairs):
    with pytest.raises(StoreError, match="differ"), store.commit() as commit:
        commit.append("table", pairs(("a", 1)))
        commit.append("table", spark.range(1))


def test_commit_preserves_unrelated_files(store, pairs):
    unrelated_file = Path(store.root.uri) / "table" / "notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    with store.commit() as commit:
        commit.replace("table", pairs(("a", 1)))
    assert unrelated_file.read_text() == "keep"
    assert store.superseded_folders() == []
