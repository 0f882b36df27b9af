"""Tests that operators comparing rows return the same results when Spark retries failed tasks."""

from pyspark import TaskContext

from postlens.llm.jaccard_join import cluster_by_jaccard
from postlens.llm.secrets import scan_secrets
from tests.llm import brute_force
from tests.llm.samples import make_documents, apply_random_edits, random_text
from tests.support import rows


def _fail_first_attempt(df):
    """Return the same rows, but make each task that reads them fail on its first attempt, after emitting its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    return df.mapInArrow(fail_once, df.schema)


def test_task_retries_do_not_change_near_duplicate_clusters(spark):
    texts = [
        apply_random_edits(random_text(seed % 7, 100), seed, seed % 4)
        for seed in range(60)
    ]
    expected = [
        row[:3] for row in brute_force.jaccard_components(dict(enumerate(texts)))
    ]
    assert (
        rows(cluster_by_jaccard(_fail_first_attempt(make_documents(spark, texts))))
        == expected
    )


def test_redactions_apply_to_correct_rows_after_task_retries(spark):
    # The tokens are synthetic test data.
    docs_df = _fail_first_attempt(
        make_documents(spark, [f"{'é' * i} token=made-up-{i}!" for i in range(40)])
    )
    redacted_df = scan_secrets(docs_df, "doc_id", "doc_id").select(
        "doc_id", "redacted_text"
    )
    assert rows(redacted_df) == [(i, f"{'é' * i} token=[REDACTED]!") for i in range(40)]
