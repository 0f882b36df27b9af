"""Stop word lists and removal.

Matching is exact on the whole token, so words with different case or attached punctuation are not removed.
"""

from collections.abc import Callable, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    posexplode_outer,
    sort_array,
    split,
    struct,
    when,
)

from postlens.functions.shapes import bigint, alias_columns, union_all
from postlens.operators.bags import explode_bags, with_bag
from postlens.plans.lookup import Lookup

# Standalone punctuation tokens that some recipes drop along with the stop words.
PUNCTUATION = (":", ";", "[", "]", '"', "'", "(", ")", ".", "?", "#", "@", "...")

# Lists up to this size are inlined in the query plan as a hash set.
_MAX_INLINE_WORDS = 20_000


def _build_word_table(
    spark: SparkSession, words: Sequence[str], lang: str | None
) -> DataFrame:
    word = explode(split(lit("\n".join(words)), "\n"))
    return spark.range(0, 1, 1, 1).select(
        word.alias("word"), lit(lang).cast("string").alias("lang")
    )


def builtin_stop_words(spark: SparkSession, languages: Sequence[str]) -> DataFrame:
    """Load Spark's built-in stop word lists, such as "english" or "turkish", as a ``(word, lang)`` table."""
    return union_all(
        _build_word_table(spark, StopWordsRemover.loadDefaultStopWords(lang), lang)
        for lang in languages
    )


def extend_stop_words(
    stop_words: DataFrame, extra_words: Sequence[str] = PUNCTUATION
) -> DataFrame:
    """Append ``extra_words`` to a ``(word, lang)`` table, with a null ``lang``."""
    return (
        stop_words.unionByName(
            _build_word_table(stop_words.sparkSession, extra_words, None)
        )
        if extra_words
        else stop_words
    )


def rewrite_tokens_by_join(
    df: DataFrame,
    tokens_col: str,
    lookup: Lookup,
    rewrite_fn: Callable[[Column], Column],
) -> DataFrame:
    """Rewrite a token array by joining it to a lookup of any size, at the cost of a shuffle.

    The other columns of ``df`` must uniquely identify a row. ``rewrite_fn`` receives each token, can reference
    the columns joined from ``lookup``, and returns null to drop the token.
    """
    key_cols = [name for name in df.columns if name != tokens_col]
    exploded = lookup.attach(
        df.select(*key_cols, posexplode_outer(tokens_col).alias("_place", "token"))
    )
    sorted_tokens = sort_array(
        collect_list(struct("_place", rewrite_fn(col("token")).alias("token")))
    )
    return (
        exploded.groupBy(*key_cols)
        .agg(array_compact(sorted_tokens["token"]).alias(tokens_col))
        .select(*df.columns)
    )


def remove_stop_words(
    df: DataFrame, tokens_col: str, stop_words: DataFrame
) -> DataFrame:
    """Remove stop words from the array column ``tokens_col``, preserving the order and duplicates of other tokens."""
    words = (
        stop_words.select(col("word").alias("token"), lit(True).alias("_listed"))
        .dropna()
        .distinct()
    )
    lookup = Lookup.of(words, ["token"])
    if not lookup.fits_broadcast or lookup.n_rows > _MAX_INLINE_WORDS:
        return rewrite_tokens_by_join(
            df, tokens_col, lookup, lambda token: when(col("_listed").isNull(), token)
        )
    remover = StopWordsRemover(
        inputCol=tokens_col,
        outputCol="_kept",
        stopWords=lookup.table.toArrow()["token"].to_pylist() or [""],
        caseSensitive=True,
    )
    return remover.transform(df).withColumn(tokens_col, col("_kept")).drop("_kept")


def stop_word_hits(df: DataFrame, tokens: Column, stop_words: DataFrame) -> DataFrame:
    """Count, per stop word, the lists that contain it, the tokens it removes and the rows it occurs in."""
    lookup = Lookup.of(
        stop_words.groupBy("word").agg(count_distinct("lang").alias("n_lists")),
        ["word"],
    )
    term_counts = explode_bags(with_bag(df, tokens)).select(
        col("term").alias("word"), "n"
    )
    matches = lookup.attach(term_counts).dropna(subset="n_lists")
    return (
        matches.unionByName(lookup.table, allowMissingColumns=True)
        .groupBy("word", "n_lists")
        .agg(
            *alias_columns(n_removed=coalesce(F.sum("n"), bigint(0)), n_rows=count("n"))
        )
    )
