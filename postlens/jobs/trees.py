"""End-to-end tree model jobs: preprocess posts, train and save the trees, then score test posts with the saved model.

Each job publishes ``vocabulary``, ``nodes``, ``predictions`` and ``metrics`` in a single commit. Test posts are never
used in training. A job raises ``TrainingError`` if a label has no examples or the vocabulary is empty.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, when

from postlens.corpus import Corpus
from postlens.functions.fields import is_fake, is_real
from postlens.functions.shapes import alias_columns
from postlens.jobs.publish import publishing
from postlens.models import trees
from postlens.models.trees import DECISION_TREE, RANDOM_FOREST, TreeParams, TreeNodes
from postlens.operators import metrics
from postlens.operators.features import Weighting
from postlens.operators.recipes import LOWERCASE, Recipe
from postlens.plans.lookup import Lookup
from postlens.schema import FAKE, REAL
from postlens.sources.store import Commit, Snapshot


def _vocabulary(snapshot: Snapshot) -> Lookup:
    return Lookup.of(snapshot.read("vocabulary").drop("df"), ["term"])


def _train_and_save_trees(
    corpus: Corpus, commit: Commit, recipe: Recipe, growth: TreeParams
) -> DataFrame:
    training = corpus.training_set(recipe)
    training.check_trainable()
    commit.replace("vocabulary", training.numbered_vocabulary())
    vocabulary = _vocabulary(commit)
    return commit.replace(
        "nodes",
        trees.build_node_table(
            trees.grow_trees(training, vocabulary, growth), vocabulary
        ),
    )


def apply_saved_trees(snapshot: Snapshot, bags: DataFrame) -> DataFrame:
    """Replace ``bag`` with ``leaves`` and ``p_fake``, using only the saved output of either tree job."""
    vectors = trees.vectors(bags, _vocabulary(snapshot), Weighting.TFIDF)
    return trees.with_leaf_predictions(
        vectors, TreeNodes.from_table(snapshot.read("nodes"))
    )


def _publish_predictions(commit: Commit, predictions: DataFrame) -> DataFrame:
    predictions = commit.replace("predictions", predictions)
    commit.replace(
        "metrics",
        metrics.compute_metrics(
            predictions, "n_test", *metrics.COUNT_METRICS, *metrics.RATIO_METRICS
        ),
    )
    return predictions


def run_random_forest(
    corpus: Corpus,
    output: str,
    recipe: Recipe = LOWERCASE,
    growth: TreeParams = RANDOM_FOREST,
) -> DataFrame:
    """Train and save a random forest (100 trees by default), and classify each test post by its mean ``p_fake``."""
    with publishing(corpus, output) as commit:
        _train_and_save_trees(corpus, commit, recipe, growth)
        scored = apply_saved_trees(commit, corpus.test_bags(recipe))
        prediction = (
            when(col("p_fake") >= 0.5, FAKE).otherwise(REAL).alias("prediction")
        )
        return _publish_predictions(
            commit, scored.select("row_id", "label", "p_fake", prediction)
        )


def run_decision_tree(
    corpus: Corpus, output: str, recipe: Recipe = LOWERCASE
) -> DataFrame:
    """Train a decision tree to classify posts as fake or real, and evaluate each of its rules on the test posts.

    The ``rules`` table has one row per node, counting the labelled test posts that reach it and those it
    classifies correctly.
    """
    with publishing(corpus, output) as commit:
        majority_label = when(col("n_real") > col("n_fake"), REAL).otherwise(FAKE)
        nodes = _train_and_save_trees(corpus, commit, recipe, DECISION_TREE).withColumn(
            "prediction", majority_label
        )
        leaf_assignments = apply_saved_trees(
            commit, corpus.test_bags(recipe)
        ).selectExpr("row_id", "label", "leaves[0] AS node")
        node_lookup = Lookup.of(
            nodes.select("node", "node_path", "prediction"), ["node"]
        )
        predictions = _publish_predictions(
            commit, node_lookup.attach(leaf_assignments).drop("node")
        )

        ancestors = expr(
            "explode(transform(sequence(1, length(node_path)), n -> left(node_path, n))) AS node_path"
        )
        count_cols = alias_columns(
            n_test=count("label"),
            test_fake=count_if(is_fake()),
            test_real=count_if(is_real()),
        )
        test_counts = (
            predictions.select("label", ancestors).groupBy("node_path").agg(*count_cols)
        )
        n_correct = when(col("prediction") == FAKE, col("test_fake")).otherwise(
            col("test_real")
        )
        rules = (
            nodes.join(test_counts, "node_path", "left")
            .withColumn("n_right", n_correct)
            .fillna(0, ["n_test", "n_right"])
        )
        output_cols = (
            "node_path",
            "term",
            "threshold",
            "n_fake",
            "n_real",
            "prediction",
            "n_test",
            "n_right",
        )
        return commit.replace("rules", rules.select(*output_cols))
