"""Train a classifier once, save it as a self-contained artifact, and use that artifact to score new posts."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from postlens.corpus import Corpus
from postlens.errors import InputError, StoreError
from postlens.jobs.classify import PROGRESS_FOLDER
from postlens.jobs.publish import publishing
from postlens.models import bayes, logistic, trees
from postlens.models.certificate import certify_logistic
from postlens.models.hinge import fit_hinge
from postlens.models.linear import LinearModel
from postlens.models.passive_aggressive import fit_passive_aggressive
from postlens.operators.features import TrainingSet, Weighting, to_bags
from postlens.operators.lexicon import LEXICON_TABLES, Lexicon
from postlens.operators.recipes import STANDARD, Recipe
from postlens.plans.concurrency import run_concurrently
from postlens.plans.lookup import Lookup
from postlens.schema import LABELS
from postlens.sources.store import Snapshot, Store

DEFAULT_CLASSIFIER = "multinomial_nb"
_SEARCH_FOLDS = 5


class FittedClassifier(NamedTuple):
    """A classifier in its persisted form: tables by name, plus the settings needed to load and validate it."""

    tables: dict[str, DataFrame]
    settings: dict[str, Any]


def _fit_bayes(training: TrainingSet, progress_folder: str) -> FittedClassifier:
    model = bayes.fit_multinomial(training)
    return FittedClassifier(
        {"model": bayes.multinomial_parameters(model)}, {"biases": model.biases}
    )


def _fit_single_score_model(
    fit: Callable[[TrainingSet], LinearModel],
    training: TrainingSet,
    progress_folder: str,
) -> FittedClassifier:
    model = fit(training)
    return FittedClassifier({"model": model.coefficients()}, {"biases": model.biases})


def _fit_logistic(
    n_folds: int | None, training: TrainingSet, progress_folder: str
) -> FittedClassifier:
    if n_folds:
        model, cv_results = logistic.fit_logistic_cv(
            training, n_folds, progress_folder=progress_folder
        )
        c = cv_results.best_c
        tables = {"cv_scores": cv_results.table(training.bags.sparkSession)}
    else:
        c, tables = 1.0, {}
        model = logistic.fit_logistic(training, c)
    tables |= {
        "model": model.coefficients(),
        "certificate": certify_logistic(model, training.bags, c),
    }
    return FittedClassifier(tables, {"biases": model.biases, "c": c})


def _fit_trees(
    growth: trees.TreeParams, training: TrainingSet, progress_folder: str
) -> FittedClassifier:
    vocabulary = Lookup.of(training.numbered_vocabulary().drop("df"), ["term"])
    nodes = trees.grow_trees(training, vocabulary, growth)
    return FittedClassifier(
        {"model": trees.build_node_table(nodes, vocabulary)},
        {"n_nodes": len(nodes.left)},
    )


CLASSIFIERS: dict[str, Callable[[TrainingSet, str], FittedClassifier]] = {
    DEFAULT_CLASSIFIER: _fit_bayes,
    "logistic": partial(_fit_logistic, None),
    "logistic_cv": partial(_fit_logistic, _SEARCH_FOLDS),
    "hinge": partial(_fit_single_score_model, fit_hinge),
    "passive_aggressive": partial(_fit_single_score_model, fit_passive_aggressive),
    "decision_tree": partial(_fit_trees, trees.DECISION_TREE),
    "random_forest": partial(_fit_trees, trees.RANDOM_FOREST),
}


def train_and_save(
    corpus: Corpus,
    model_folder: str,
    recipe: Recipe = STANDARD,
    posts: DataFrame | None = None,
    classifier: str = DEFAULT_CLASSIFIER,
) -> None:
    """Fit a classifier and save its vocabulary, model, word lists and full recipe in a single commit.

    Trains on ``posts``, which defaults to the corpus's training posts. ``classifier`` must be a key of ``CLASSIFIERS``.
    Logistic models are saved with an optimality ``certificate``, and an interrupted search for the regularization
    strength resumes on the next run. A folder is limited to one classifier type, so that its reports cannot become
    stale and the prediction schema never changes under a running stream.
    """
    if classifier not in CLASSIFIERS:
        raise InputError(
            f"there is no classifier '{classifier}'; choose from {', '.join(CLASSIFIERS)}"
        )
    recipe_settings = recipe.settings()
    with publishing(corpus, model_folder) as commit:
        existing_classifier = commit.notes.get(
            "settings", {"classifier": classifier}
        ).get("classifier", DEFAULT_CLASSIFIER)
        if existing_classifier != classifier:
            raise InputError(
                f"{model_folder} holds a {existing_classifier} model; save {classifier} in a folder of its own"
            )

        def save_model() -> None:
            examples = (
                None
                if posts is None
                else recipe.training_examples(posts, corpus.lexicon)
            )
            training = corpus.training_set(recipe, examples=examples)
            fitted, _ = run_concurrently(
                corpus.spark,
                lambda: CLASSIFIERS[classifier](
                    training, f"{model_folder}/{PROGRESS_FOLDER}"
                ),
                lambda: commit.replace("vocabulary", training.numbered_vocabulary()),
            )
            commit.replace_all(fitted.tables)
            commit.notes["settings"] = fitted.settings | {
                "classifier": classifier,
                "recipe": recipe_settings,
                "n_terms": training.n_terms,
                "n_examples": training.n_examples,
            }

        def save_word_lists() -> None:
            commit.replace_all(
                {
                    name: corpus.table(name)
                    for name in (*LEXICON_TABLES, "term_stop_words")
                }
            )

        run_concurrently(corpus.spark, save_model, save_word_lists)


@dataclass(frozen=True)
class SavedModel:
    """A trained classifier bundled with the text preprocessing it expects. ``c`` is set only for logistic models."""

    recipe: Recipe
    lexicon: Lexicon | None
    model: LinearModel | trees.Forest
    c: float | None = None

    @classmethod
    def load(cls, spark: SparkSession, model_folder: str) -> "SavedModel":
        """Load a model saved by :func:`train_and_save`, raising an error if it is missing, incomplete or corrupt.

        The output folder of a retraining job resolves to its current serving model.
        """
        store = Store(spark, model_folder)
        saved = store.snapshot()
        if "serving" in saved.notes:
            return cls.load(spark, (store.root / saved.notes["serving"]).uri)
        if "settings" not in saved.notes:
            raise StoreError(f"{model_folder} holds no completely written model")
        if isinstance(saved.notes["settings"]["recipe"], str):
            raise StoreError(
                f"the model in {model_folder} was saved without the steps of its recipe; train it again"
            )
        settings = saved.notes["settings"]
        recipe = Recipe.from_settings(settings["recipe"])
        lexicon, model = run_concurrently(
            spark,
            lambda: (
                Lexicon.of(*map(saved.read, LEXICON_TABLES))
                if recipe.prepares_test_text
                else None
            ),
            lambda: (_load_trees if "n_nodes" in settings else _load_linear_model)(
                saved, model_folder
            ),
        )
        return cls(recipe, lexicon, model, settings.get("c"))

    def predict(self, posts: DataFrame) -> DataFrame:
        """Replace ``post_text`` with scores and a prediction. The remaining columns must uniquely identify a post.

        Naive Bayes returns one score per label, and logistic regression and tree models return ``p_fake``. The other
        classifiers return a single ``score``, where a positive value means real.
        """
        bags = to_bags(self.recipe.for_scoring(posts, self.lexicon))
        return (
            self.model.predict(bags)
            if self.c is None
            else logistic.predict_probability(self.model, bags)
        )


def _load_trees(saved: Snapshot, model_folder: str) -> trees.Forest:
    settings = saved.notes["settings"]
    vocabulary = Lookup.of(saved.read("vocabulary").drop("df"), ["term"])
    nodes = trees.TreeNodes.from_table(saved.read("model"))
    if (len(nodes.left), vocabulary.n_rows) != (
        settings["n_nodes"],
        settings["n_terms"],
    ):
        raise StoreError(
            f"{model_folder} lacks some of its {settings['n_nodes']} nodes or {settings['n_terms']} terms"
        )
    return trees.Forest(vocabulary, nodes)


def _load_linear_model(saved: Snapshot, model_folder: str) -> LinearModel:
    settings = saved.notes["settings"]
    model_df = saved.read("model")
    if "score" in settings["biases"]:
        model_df = model_df.withColumnRenamed("weight", "score")
    else:
        score_cols = (
            F.max(when(col("label") == label, col("weight"))).alias(f"score_{label}")
            for label in LABELS
        )
        model_df = (
            model_df.groupBy("term")
            .agg(*score_cols)
            .join(saved.read("vocabulary"), "term")
        )
    weights = Lookup.of(
        model_df.select("term", "idf", *settings["biases"]).dropna(), ["term"]
    )
    if weights.n_rows != settings["n_terms"]:
        raise StoreError(
            f"{model_folder} has weights for {weights.n_rows} of its {settings['n_terms']} terms"
        )
    return LinearModel(
        weights,
        settings["biases"],
        Weighting.TFIDF,
        settings["n_terms"],
        settings["n_examples"],
    )


def score_posts(posts: DataFrame, model_folder: str, output: str) -> DataFrame:
    """Publish ``predictions`` from a saved model. Columns other than ``post_text`` must uniquely identify a post."""
    model = SavedModel.load(posts.sparkSession, model_folder)
    with Store(posts.sparkSession, output).commit() as commit:
        return commit.replace("predictions", model.predict(posts))


def score_feed(feed: DataFrame, model_folder: str, output: str) -> DataFrame:
    """Deduplicate feed messages and publish ``predictions`` from a saved model, one per ``feed_id``."""
    return score_posts(
        feed.select("feed_id", "post_id", "post_text").distinct(), model_folder, output
    )
