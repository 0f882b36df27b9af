"""The four preprocessing recipes that turn posts into model-ready examples ``(row_id, example_text, label)``."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from postlens.errors import InputError
from postlens.functions import cleaning
from postlens.functions.fields import has_usable_label, is_fake, merged_label
from postlens.functions.reposts import is_repost
from postlens.functions.shapes import (
    explode_rows,
    bigint,
    alias_columns,
    union_with_tag,
)
from postlens.operators.duplicates import keep_first, with_bare_text
from postlens.operators.lexicon import Lexicon
from postlens.operators.reposts import drop_reposts
from postlens.operators.stop_words import PUNCTUATION
from postlens.plans.staging import spread


def to_raw_examples(posts: DataFrame) -> DataFrame:
    """Rename ``post_text`` to ``example_text`` without preprocessing, filling nulls with the empty string."""
    return posts.fillna("", "post_text").withColumnRenamed("post_text", "example_text")


@dataclass(frozen=True)
class Recipe:
    """Settings for filtering and preprocessing posts, and the maximum document frequency for pruning terms."""

    name: str
    clean: cleaning.Cleaner
    max_df_percent: int
    extra_stop_words: Sequence[str] = ()
    drops_reposts: bool = False
    dedups_on: Literal["bare_text", "example_text"] | None = None
    prepares_test_text: bool = True

    def settings(self) -> dict:
        """Serialize the recipe to a plain dict. Raises if the cleaner is not composed of built-in steps."""
        return vars(self) | {
            "clean": cleaning.serialize_cleaner(self.clean),
            "extra_stop_words": list(self.extra_stop_words),
        }

    @classmethod
    def from_settings(cls, settings: dict) -> "Recipe":
        """Deserialize a recipe from the output of :meth:`settings`."""
        return cls(
            **settings | {"clean": cleaning.deserialize_cleaner(settings["clean"])}
        )

    def prepare(self, posts: DataFrame, lexicon: Lexicon) -> DataFrame:
        """Replace ``post_text`` with ``example_text`` by cleaning it, removing stop words and lemmatizing."""
        cleaned = posts.withColumn("post_text", self.clean("post_text"))
        lemmatized = lexicon.lemmatize(cleaned, "post_text", self.extra_stop_words)
        return lemmatized.withColumnRenamed("post_text", "example_text")

    def for_scoring(self, posts: DataFrame, lexicon: Lexicon | None) -> DataFrame:
        """Replace ``post_text`` with the non-null ``example_text`` that this recipe's models score."""
        return (
            self.prepare(posts, lexicon)
            if self.prepares_test_text
            else to_raw_examples(posts)
        )

    def training_examples(self, posts: DataFrame, lexicon: Lexicon) -> DataFrame:
        """Build the training examples. Rows are filtered as early as possible, before text preprocessing."""
        df = (
            spread(posts)
            .filter(has_usable_label())
            .select("row_id", "post_text", merged_label())
        )
        if self.drops_reposts:
            df = drop_reposts(df)
        if self.dedups_on == "bare_text":
            df = keep_first(with_bare_text(df), ["bare_text"]).drop("bare_text")
        examples = self.prepare(df, lexicon)
        return (
            keep_first(examples, ["example_text"])
            if self.dedups_on == "example_text"
            else examples
        )

    def test_examples(
        self,
        posts: DataFrame,
        lexicon: Lexicon,
        extra_cols: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Build one example per test post, regardless of its label, passing through ``extra_cols``."""
        return self.for_scoring(
            spread(posts).select("row_id", "post_text", merged_label(), *extra_cols),
            lexicon,
        )


STANDARD = Recipe("standard", cleaning.clean_standard, 5, dedups_on="example_text")
LOWERCASE = Recipe(
    "lowercase", cleaning.clean_lowercase, 20, PUNCTUATION, dedups_on="bare_text"
)
NO_REPOSTS = Recipe(
    "no_reposts",
    cleaning.clean_no_reposts,
    20,
    PUNCTUATION,
    drops_reposts=True,
    prepares_test_text=False,
)
LIGHT = Recipe("light", cleaning.clean_light, 10, prepares_test_text=False)

RECIPES = {recipe.name: recipe for recipe in (STANDARD, LOWERCASE, NO_REPOSTS, LIGHT)}


def get_recipe(name: str) -> Recipe:
    """Return the built-in recipe with the given name."""
    if name not in RECIPES:
        raise InputError(f"unknown recipe '{name}'; choose from {', '.join(RECIPES)}")
    return RECIPES[name]


def recipe_funnel(
    posts: DataFrame, lexicon: Lexicon, recipes: Sequence[Recipe]
) -> DataFrame:
    """Count, per recipe, the posts dropped for invalid labels, then as reposts, then as duplicates, and those left."""
    n_reposts = count_if(has_usable_label() & is_repost("post_text"))
    input_counts = spread(posts).agg(
        explode_rows(
            {
                "recipe": recipe.name,
                "n_input": count("*"),
                "n_bad_label": count_if(~has_usable_label()),
                "n_reposts": n_reposts if recipe.drops_reposts else bigint(0),
            }
            for recipe in recipes
        )
    )
    output_aggs = alias_columns(
        n_train=count("*"),
        n_fake=count_if(is_fake()),
        n_empty=count_if(col("example_text") == ""),
    )
    output_counts = union_with_tag(
        "recipe",
        {
            recipe.name: recipe.training_examples(posts, lexicon).agg(*output_aggs)
            for recipe in recipes
        },
    )
    n_duplicates = (
        col("n_input") - col("n_bad_label") - col("n_reposts") - col("n_train")
    )
    return input_counts.join(output_counts, "recipe").select(
        *input_counts.columns,
        n_duplicates.alias("n_duplicates"),
        "n_train",
        "n_fake",
        "n_empty",
    )
