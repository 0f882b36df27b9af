"""Correctness and data skew tests for lookup joins, row numbering and staging."""

import random
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from postlens.errors import InputError
from postlens.plans import concurrency, numbering, staging
from postlens.plans.lookup import BROADCAST_LIMIT_SETTING, Lookup
from postlens.sources.filesystem import SharedPath
from tests.support import create_df, rows


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("limit", [0, 500, 1 << 20])
def test_lookup_has_left_join_semantics(spark, set_conf, limit):
    set_conf(BROADCAST_LIMIT_SETTING, limit)
    values = {f"key{i}": i for i in range(40)} | {"hot": -1, "hot without value": None}
    keys = [
        *values,
        "unknown",
        *["hot", "hot without value", "hot and unknown", None] * 30,
    ]
    lookup = Lookup.of(
        create_df(spark, "key string, value int", values.items()),
        ["key"],
        total=F.sum("value"),
    )
    assert (lookup.n_rows, lookup.measures, lookup.fits_broadcast) == (
        42,
        {"total": 779},
        limit > 500,
    )
    joined_df = lookup.attach(create_df(spark, "i int, key string", enumerate(keys)))
    assert rows(joined_df.select("i", "value")) == [
        (i, values.get(key)) for i, key in enumerate(keys)
    ]


@pytest.mark.parametrize("hot_key", ["'7'", "'unknown'", "null"])
def test_lookup_avoids_partition_skew_on_hot_key(spark, set_conf, hot_key):
    set_conf(BROADCAST_LIMIT_SETTING, 2_000)
    set_conf("spark.sql.adaptive.enabled", "false")
    facts_df = spark.range(0, 24_000, 1, 8).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, string(id % 5000)) AS key"
    )
    joined_df = Lookup.of(
        spark.range(5_000).selectExpr("string(id) AS key", "id AS value"), ["key"]
    ).attach(facts_df)
    assert max_partition_rows(joined_df) < 3_000


def test_lookup_size_estimate_includes_key_bytes(spark, set_conf):
    set_conf(BROADCAST_LIMIT_SETTING, 10_000)
    assert not Lookup.of(
        create_df(spark, "key string", [("x" * 10_000,)]), ["key"]
    ).fits_broadcast


def test_row_number_per_group_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    rng = random.Random(1)
    data = [
        (rng.choice(["a", "a", "a", "b", None]), key)
        for key in rng.sample(range(-(10**15), 10**15), 2_000)
    ]
    numbered_df = numbering.with_row_number(
        create_df(spark, "class string, key long", data),
        ["key"],
        "n",
        ["class"],
        "size",
    )
    keys_by_group = {
        group: sorted(key for row_group, key in data if row_group == group)
        for group in (None, "a", "b")
    }
    assert rows(numbered_df) == [
        (group, key, n, len(keys))
        for group, keys in keys_by_group.items()
        for n, key in enumerate(keys)
    ]
    assert max_partition_rows(numbered_df) < 500


def test_row_number_handles_empty_input(spark):
    assert rows(numbering.with_row_number(spark.range(0), ["id"], "n")) == []


@pytest.mark.parametrize("one_task_rows", [0, 100])
def test_rank_counts_breaks_ties_by_key(spark, monkeypatch, one_task_rows):
    monkeypatch.setattr(numbering, "ONE_TASK_ROWS", one_task_rows)
    expected = [
        ("test", "z", 1, 1),
        ("train", "B", 2, 2),
        ("train", "a", 2, 3),
        ("train", "c", 9, 1),
    ]
    counts_df = create_df(
        spark, "split string, key string, n long", [row[:3] for row in expected]
    )
    assert rows(numbering.rank_counts(counts_df, "key", "n", ["split"])) == expected


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    shared_uri = staging.get_checkpoint_dir(spark).uri
    checkpoint_dir = SharedPath(spark, spark.sparkContext.getCheckpointDir())
    assert shared_uri in checkpoint_dir.uri and staging.scratch_folder(
        spark, "test"
    ).startswith(shared_uri)
    existing_names = set(checkpoint_dir.names())
    materialized_df = staging.materialize(spark.range(5))
    assert set(checkpoint_dir.names()) - existing_names
    assert materialized_df.count() == 5


def test_metrics_and_row_numbers_are_correct_after_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    flaky_df = spark.range(0, 3_000, 3, 4).mapInArrow(fail_first_attempt, "id long")
    assert staging.materialize_measured(flaky_df, n=count("*"))[1] == {"n": 1_000}
    assert rows(numbering.with_row_number(flaky_df, ["id"], "n")) == [
        (3 * n, n) for n in range(1_000)
    ]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        staging.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_map_as_completed_yields_all_successes_before_raising(spark):
    results = {}
    with pytest.raises(ZeroDivisionError):
        results.update(concurrency.map_as_completed(spark, lambda n: 6 // n, [0, 2, 3]))
    assert results == {2: 3, 3: 2}
