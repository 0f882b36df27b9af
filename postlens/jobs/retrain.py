"""Ingest new and corrected posts, retrain, and promote the new model only if it outperforms the serving model.

The output folder is a store whose metadata points to the serving model. It also contains the stored ``posts`` and,
under ``models``, one saved model per version of the posts. Models are fully written before a commit references them
and are never overwritten, so scoring from the output folder keeps working if a run fails at any point.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from postlens.corpus import Corpus
from postlens.functions.fields import merged_label
from postlens.functions.shapes import explode_rows, bigint, union_with_tag
from postlens.jobs import ingest
from postlens.jobs.serving import SavedModel, train_and_save
from postlens.operators import metrics
from postlens.operators.recipes import STANDARD, Recipe
from postlens.plans.concurrency import map_concurrently, run_concurrently
from postlens.plans.staging import spread
from postlens.sources.store import Store

CURRENT, RETRAINED = "current", "retrained"


def run_retraining(
    corpus: Corpus, inbox: str, output: str, recipe: Recipe = STANDARD
) -> DataFrame:
    """Upsert the new files in ``inbox``, retrain, and replace the serving model if test accuracy improves.

    The first run bootstraps the posts and the model from the corpus's training posts. A run with no new files returns
    the previous comparison. The ``history`` table records every comparison, with the folders of both models.
    """
    spark = corpus.spark
    store = Store(corpus.spark, output)
    posts_store = Store(spark, (store.root / "posts").uri)

    def train_if_missing(version: str, training_posts: DataFrame) -> str:
        folder = f"models/{version}"
        if not Store(spark, (store.root / folder).uri).snapshot().version:
            train_and_save(corpus, (store.root / folder).uri, recipe, training_posts)
        return folder

    def init_serving_model() -> None:
        if "serving" not in store.snapshot().notes:
            initial_folder = train_if_missing("initial", corpus.train)
            with store.commit() as commit:
                commit.notes["serving"] = initial_folder

    def init_posts() -> None:
        if "current_posts" not in posts_store.snapshot():
            ingest.start_current_posts(corpus.train, posts_store.root.uri)

    run_concurrently(spark, init_serving_model, init_posts)
    updated_posts = ingest.upsert_posts(
        spark, inbox, posts_store.root.uri
    ).withColumnRenamed("post_id", "row_id")
    posts_version = posts_store.snapshot().version
    metadata = store.snapshot().notes
    if metadata.get("posts_version") != posts_version:
        folders = {
            CURRENT: metadata["serving"],
            RETRAINED: train_if_missing(f"posts-{posts_version:06d}", updated_posts),
        }
        models = map_concurrently(
            spark,
            lambda folder: SavedModel.load(spark, (store.root / folder).uri),
            folders.values(),
        )
        with store.commit() as commit:
            comparison = commit.replace(
                "metrics",
                _compare_models(dict(zip(folders, models, strict=True)), corpus.test),
            )
            folder_col = when(col("model") == CURRENT, folders[CURRENT]).otherwise(
                folders[RETRAINED]
            )
            commit.append(
                "history",
                comparison.withColumns(
                    {"posts_version": lit(posts_version), "folder": folder_col}
                ),
            )
            commit.notes.update(
                serving=folders[comparison.filter("serving").first().model],
                posts_version=posts_version,
            )
    return store.read("metrics")


def _compare_models(models: dict[str, SavedModel], test_posts: DataFrame) -> DataFrame:
    posts = spread(test_posts).select("row_id", "post_text", merged_label())
    predictions = union_with_tag(
        "model",
        {name: saved_model.predict(posts) for name, saved_model in models.items()},
    )
    pivoted = (
        predictions.groupBy("row_id", "label")
        .pivot("model", list(models))
        .agg(F.max("prediction"))
    )
    models_disagree = col(CURRENT) != col(RETRAINED)
    win_counts = {
        name: count_if(models_disagree & (col(name) == col("label"))) for name in models
    }
    is_improved = win_counts[RETRAINED] > win_counts[CURRENT]
    return pivoted.agg(
        explode_rows(
            {
                "model": name,
                "n_train": bigint(saved_model.model.n_examples),
                "n_terms": bigint(saved_model.model.n_terms),
            }
            | metrics.measures(
                "n_test", *metrics.COUNT_METRICS, "accuracy", "f1_fake", of=name
            )
            | {
                "n_only_right": win_counts[name],
                "serving": is_improved == (name == RETRAINED),
            }
            for name, saved_model in models.items()
        )
    )
