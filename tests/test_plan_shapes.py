"""Scalability checks on physical plans, including the plans upstream of checkpoints."""

import re
from contextlib import redirect_stdout
from io import StringIO
from threading import Lock
from unittest.mock import patch

import pytest

from postlens.queries import catalog

QUERIES = catalog()


@pytest.fixture
def plans_of(spark, awkward):
    """Return a function that captures the explain output of a query's final and checkpointed plans."""
    df_class = type(spark.range(0))
    stdout_lock = Lock()
    original_checkpoint = df_class.checkpoint

    def capture_plans(name: str) -> str:
        buffer = StringIO()

        def record_plan(df):
            with stdout_lock, redirect_stdout(buffer):
                df.explain("formatted")
            return df

        with patch.object(
            df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        ):
            record_plan(QUERIES[name](spark, awkward))
        return buffer.getvalue()

    return capture_plans


@pytest.mark.parametrize(
    "name",
    [
        "bayes_cross_validation",
        "term_vocabulary",
        "language_counts",
        "export_post_files",
    ],
)
def test_no_cross_join_row_udf_or_single_partition_window(plans_of, name):
    plans = plans_of(name)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )
    assert not re.search(
        r"windowspecdefinition\((\w+#\w+ (ASC|DESC)|specifiedwindowframe)", plans
    )


def test_cleaning_prunes_columns_and_avoids_shuffles_and_python_udfs(plans_of):
    plans = plans_of("clean_standard")
    assert "ReadSchema: struct<row_id:bigint,post_text:string>" in plans
    assert not re.search("Exchange|Python", plans)


def test_preview_filter_is_pushed_down(plans_of):
    plans = plans_of("event_preview")
    assert (
        "StringContains(image_ids,sandy)" in plans and "TakeOrderedAndProject" in plans
    )


def test_deduplication_uses_partial_aggregation_and_one_shuffle(plans_of):
    plans = plans_of("dedup_posts")
    assert "partial_min" in plans and "Window" not in plans
    assert plans.count("hashpartitioning") == 1


def test_language_detection_does_not_shuffle_texts(spark, awkward, capsys):
    QUERIES["detect_language"](spark, awkward).explain()
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and not re.search("Exchange|ExistingRDD", plan)


def test_each_post_is_preprocessed_once(plans_of):
    assert (
        len(
            re.findall(
                r"^\(\d+\) ArrowEvalPython", plans_of("holdout_metrics"), re.MULTILINE
            )
        )
        == 2
    )
