"""End-to-end job tests covering results, output tables, failure handling and recovery."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import upper

from postlens.corpus import Corpus
from postlens.errors import InputError, StoreError, TrainingError
from postlens.functions import cleaning
from postlens.jobs import classify, publish, serving, studies
from postlens.operators.recipes import STANDARD
from postlens.sources.store import Store
from tests.support import (
    assert_same_rows,
    read_records,
    rows,
    stopped_before_commit,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "output"))


@pytest.mark.parametrize("job", [classify.run_light, classify.run_lowercase])
def test_job_publishes_nothing_when_real_label_is_missing(
    spark, awkward, altered, store, job
):
    fake_posts = [
        post for post in read_records(awkward, "train_posts") if post["label"] != "real"
    ]
    with pytest.raises(
        TrainingError, match="no training example with the label 'real'"
    ):
        job(Corpus(spark, altered(train_posts=fake_posts)), store.root.uri)
    assert store.snapshot().names() == []


def dense_bayes_accuracy(train, test, bernoulli):
    scores = []
    for label in ("fake", "real"):
        class_features = train.x[train.labels == label]
        if bernoulli:
            presence_probs = ((class_features > 0).sum(0) + 1) / (
                len(class_features) + 2
            )
            log_likelihood = np.log(
                np.where(test.x > 0, presence_probs, 1 - presence_probs)
            ).sum(1)
        else:
            log_likelihood = test.x @ np.log(
                (class_features.sum(0) + 1)
                / (class_features.sum() + class_features.shape[1])
            )
        scores.append(log_likelihood + np.log(len(class_features)))
    is_correct = np.where(scores[1] - scores[0] > 1e-9, "real", "fake") == test.labels
    return is_correct.sum() / sum(label is not None for label in test.labels)


def test_custom_recipe_round_trips_or_is_rejected(spark, corpus, store):
    cleaner = cleaning.chain(
        partial(cleaning.remove_pattern, pattern="[aeiou]"), cleaning.clean_lowercase
    )
    recipe = replace(
        STANDARD,
        name="consonants",
        clean=cleaner,
        extra_stop_words=("strm",),
        max_df_percent=30,
    )
    with pytest.raises(InputError, match="cannot be saved"):
        serving.train_and_save(
            corpus,
            store.root.uri,
            replace(recipe, clean=cleaning.chain(cleaner, upper)),
        )
    serving.train_and_save(corpus, store.root.uri, recipe)
    predictions_df = serving.SavedModel.load(spark, store.root.uri).predict(
        corpus.test.select("row_id", "post_text")
    )
    assert_same_rows(
        rows(predictions_df),
        rows(studies.predict_with_bayes(corpus, recipe).drop("label")),
    )


def test_load_rejects_missing_uncommitted_or_corrupt_model(spark, corpus, store):
    with pytest.raises(StoreError, match="no completely written model"):
        serving.SavedModel.load(spark, store.root.uri)
    with stopped_before_commit():
        serving.train_and_save(corpus, store.root.uri)
    with pytest.raises(StoreError, match="no completely written model"):
        serving.SavedModel.load(spark, store.root.uri)
    serving.train_and_save(corpus, store.root.uri)
    with store.commit() as commit:
        commit.replace("model", commit.read("model").limit(10))
    with pytest.raises(StoreError, match="has weights for"):
        serving.SavedModel.load(spark, store.root.uri)


def test_rerun_overwrites_holdout_table(spark, corpus, altered, store):
    publish.publish_holdout(corpus, store.root.uri)
    small_input_dir = altered(train_posts=[{"row_id": 5}], test_posts=[{"row_id": 1}])
    publish.publish_holdout(Corpus(spark, small_input_dir), store.root.uri)
    assert [row[:3] for row in rows(store.read("holdout"))] == [
        ("test", 1, 1),
        ("train", 5, 0),
    ]
    (table_dir,) = store.snapshot().folders("holdout")
    assert sorted(path.name for path in Path(table_dir).glob("split=*")) == [
        "split=test",
        "split=train",
    ]


def test_timestamps_are_read_as_utc(spark, awkward, set_conf):
    expected = rows(Corpus(spark, awkward).table("post_feed"))
    set_conf("spark.sql.parquet.inferTimestampNTZ.enabled", "false")
    assert rows(Corpus(spark, awkward).table("post_feed")) == expected


def test_rejects_input_with_invalid_schema(spark, altered, store):
    input_dir = altered()
    pq.write_table(
        pa.table({"row_id": [1], "post_id": [7e17]}), f"{input_dir}/test_posts.parquet"
    )
    with pytest.raises(
        InputError,
        match="post_id should be bigint but is double; post_text .* is missing",
    ):
        publish.publish_holdout(Corpus(spark, input_dir), store.root.uri)
