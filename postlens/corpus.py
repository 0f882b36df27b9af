"""Job inputs: labelled train and test posts, word lists and language samples."""

from collections.abc import Callable
from threading import Lock
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from postlens.operators.features import (
    TFIDF,
    FeatureKind,
    TrainingSet,
    Weighting,
    to_bags,
)
from postlens.operators.holdout import union_splits
from postlens.operators.language import LanguageDetector
from postlens.operators.lexicon import LEXICON_TABLES, Lexicon
from postlens.operators.recipes import Recipe
from postlens.operators.translation import translate, build_translation_lookup
from postlens.plans.concurrency import map_concurrently, run_concurrently
from postlens.schema import SPLITS, TEST, TRAIN
from postlens.sources import post_files
from postlens.sources.tables import read_table

Value = TypeVar("Value")


class Corpus:
    """Lazy access to the Parquet tables in ``folder``. Each table is loaded and validated once, on first use.

    ``train_files`` and ``test_files`` are paths to TSV post files, or folders of them, that override
    the ``train_posts`` and ``test_posts`` tables. Instances are thread-safe, so concurrent job steps
    can share one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        train_files: str | None = None,
        test_files: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.train_files = train_files
        self.test_files = test_files
        self._built: dict[str, Any] = {}
        self._locks: dict[str, Lock] = {}

    def _once(self, key: str, factory: Callable[[], Value]) -> Value:
        with self._locks.setdefault(key, Lock()):
            if key not in self._built:
                self._built[key] = factory()
            return self._built[key]

    def table(self, name: str) -> DataFrame:
        """Return the input table with the given name."""
        return self._once(name, lambda: read_table(self.spark, self.folder, name))

    @property
    def file_records(self) -> dict[str, DataFrame]:
        """The parsed records, both valid and invalid, of each split that is read from post files."""
        paths_by_split = {TRAIN: self.train_files, TEST: self.test_files}
        return self._once(
            "file_records",
            lambda: {
                split: post_files.read_records(self.spark, path)
                for split, path in paths_by_split.items()
                if path
            },
        )

    def _posts(self, split: str) -> DataFrame:
        if split in self.file_records:
            return self._once(
                split, lambda: post_files.number_in_file_order(self.file_records[split])
            )
        return self.table(f"{split}_posts")

    @property
    def train(self) -> DataFrame:
        """The training posts."""
        return self._posts(TRAIN)

    @property
    def test(self) -> DataFrame:
        """The test posts."""
        return self._posts(TEST)

    @property
    def posts(self) -> DataFrame:
        """The union of the training and test posts, with a ``split`` column."""
        return self.per_split(lambda posts: posts)

    def per_split(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to each split and union the results, adding a ``split`` column."""
        return union_splits(
            *map_concurrently(
                self.spark, lambda split: transform(self._posts(split)), SPLITS
            )
        )

    @property
    def lexicon(self) -> Lexicon:
        """The stop words and lemmas shared by all recipes."""
        return self._once(
            "lexicon",
            lambda: Lexicon.of(
                *map_concurrently(self.spark, self.table, LEXICON_TABLES)
            ),
        )

    @property
    def language_detector(self) -> LanguageDetector:
        """The language detector fitted on all language samples."""
        return self._once(
            "language_detector",
            lambda: LanguageDetector.fit(self.table("language_samples")),
        )

    def translated_posts(self, *extra_cols: str) -> DataFrame:
        """Return both splits with each post's language, its translation into the main language, and ``extra_cols``."""
        detector_and_lookup = run_concurrently(
            self.spark,
            lambda: self.language_detector,
            lambda: build_translation_lookup(self.table("glossary")),
        )
        return translate(
            self.posts.select("split", "row_id", *extra_cols, "post_text"),
            *detector_and_lookup,
        )

    def training_examples(self, recipe: Recipe) -> DataFrame:
        """Return the training posts preprocessed by ``recipe``."""
        return recipe.training_examples(
            *run_concurrently(self.spark, lambda: self.train, lambda: self.lexicon)
        )

    def test_examples(self, recipe: Recipe) -> DataFrame:
        """Return the test posts preprocessed by ``recipe``."""
        return recipe.test_examples(self.test, self.lexicon)

    def test_bags(self, recipe: Recipe, kind: FeatureKind = TFIDF) -> DataFrame:
        """Return the recipe's test examples as bags of words, ready for scoring."""
        return to_bags(self.test_examples(recipe), kind)

    def training_set(
        self,
        recipe: Recipe,
        kind: FeatureKind = TFIDF,
        examples: DataFrame | None = None,
    ) -> TrainingSet:
        """Build the recipe's training bags of words and vocabulary; pass ``examples`` to reuse precomputed ones.

        The recipe's maximum document frequency applies only to TF-IDF features; raw counts are not pruned.
        """
        examples_df, stop_terms = run_concurrently(
            self.spark,
            lambda: self.training_examples(recipe) if examples is None else examples,
            lambda: self.table("term_stop_words") if kind.uses_stop_terms else None,
        )
        max_df_percent = (
            recipe.max_df_percent if kind.weighting is Weighting.TFIDF else 100
        )
        return TrainingSet.of(examples_df, stop_terms, kind, max_df_percent)
