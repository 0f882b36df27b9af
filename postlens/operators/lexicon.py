"""Noun lemmatization and stop word removal, which turn cleaned text into example text.

The lemma rules are applied once to the dictionary, using joins, rather than to every token of the posts.
Combined with the stop word list, this gives one replacement table whose size is independent of the posts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    nullif,
    when,
)

from postlens.functions.tokens import whitespace_tokens
from postlens.operators.stop_words import rewrite_tokens_by_join
from postlens.plans.lookup import Lookup
from postlens.plans.numbering import top_n_per_group

# Input tables for Lexicon.of, in argument order.
LEXICON_TABLES = ("stop_words", "noun_lemmas", "noun_exceptions")

# (plural suffix, singular suffix) pairs for regular nouns.
NOUN_SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)


def _lemma_candidates(nouns: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Return candidate ``(token, lemma)`` pairs, except where the token is itself a noun no longer than the lemma."""
    plurals, singulars = map(list, zip(*NOUN_SUFFIX_RULES, strict=True))
    regular = (
        nouns.select(
            "lemma",
            inline(arrays_zip(lit(plurals), lit(singulars))).alias(
                "plural", "singular"
            ),
        )
        .filter("endswith(lemma, singular)")
        .selectExpr(
            "left(lemma, length(lemma) - length(singular)) || plural AS token", "lemma"
        )
        .join(exceptions.select("form"), expr("token = form"), "left_anti")
    )
    dictionary = nouns.toDF("noun")
    irregular = exceptions.select("form", "lemma").join(
        dictionary, expr("lemma = noun"), "left_semi"
    )
    is_token_preferred = expr("token = noun AND length(noun) <= length(lemma)")
    return regular.union(irregular).join(dictionary, is_token_preferred, "left_anti")


def _select_shortest_lemma(candidates: DataFrame) -> DataFrame:
    return top_n_per_group(
        candidates, ["token"], [length("lemma"), "lemma"], 1, "_rank"
    ).drop("_rank")


def build_lemma_table(nouns: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Return ``(token, lemma)`` for every token that differs from its lemma.

    A token's candidates are itself plus its listed exceptions or, if it has none, the result of each
    matching suffix rule. Its lemma is the shortest candidate in ``nouns``; ties prefer the token itself,
    then the lexicographically smallest. Applying the rules in reverse to each noun finds all such tokens.
    """
    return _select_shortest_lemma(_lemma_candidates(nouns, exceptions))


def token_lemmas(
    df: DataFrame, tokens: Column, nouns: DataFrame, exceptions: DataFrame
) -> DataFrame:
    """Return each distinct token with its lemma and occurrence count."""
    token_counts = (
        df.select(explode(tokens).alias("token"))
        .groupBy("token")
        .agg(count("*").alias("n_uses"))
    )
    return token_counts.join(
        build_lemma_table(nouns, exceptions), "token", "left"
    ).select("token", coalesce("lemma", "token").alias("lemma"), "n_uses")


@dataclass(frozen=True)
class Lexicon:
    """Stop words and lemmas in a single ``(token, lemma)`` lookup, where stop words map to the empty string.

    ``shipped`` is the broadcast copy of the lookup, or None if it exceeds the broadcast limit.
    """

    replacements: Lookup
    shipped: Broadcast | None

    @classmethod
    def of(
        cls, stop_words: DataFrame, nouns: DataFrame, exceptions: DataFrame
    ) -> "Lexicon":
        """Build a lexicon from the word lists. Stop word removal takes precedence over lemmatization."""
        stop_entries = stop_words.select(
            col("word").alias("token"), lit("").alias("lemma")
        )
        replacements = Lookup.of(
            _select_shortest_lemma(
                _lemma_candidates(nouns, exceptions).union(stop_entries)
            ),
            ["token"],
        )
        if not replacements.fits_broadcast:
            return cls(replacements, None)
        sc = stop_words.sparkSession.sparkContext
        return cls(
            replacements, sc.broadcast(replacements.table.toArrow().combine_chunks())
        )

    def lemmatize(
        self, df: DataFrame, text_col: str, extra_stop_words: Sequence[str] = ()
    ) -> DataFrame:
        """Replace ``text_col`` with the lemmas of its tokens, without stop words, joined by single spaces.

        Null text becomes the empty string. The other columns must uniquely identify a row.
        """
        if self.shipped:
            return df.withColumn(
                text_col, _make_lemmatizer(self.shipped, extra_stop_words)(text_col)
            )

        def rewrite_token(token: Column) -> Column:
            return when(
                ~token.isin("", *extra_stop_words),
                nullif(coalesce("lemma", token), lit("")),
            )

        lemmatized = rewrite_tokens_by_join(
            df.withColumn(text_col, whitespace_tokens(text_col)),
            text_col,
            self.replacements,
            rewrite_token,
        )
        return lemmatized.withColumn(text_col, array_join(text_col, " "))


def _make_lemmatizer(
    replacements: Broadcast, extra_stop_words: Sequence[str]
) -> Callable[[str], Column]:
    """Build a vectorized UDF that looks up lemmas without exploding posts into tokens.

    Map lookups in Spark SQL are linear scans, and exploding, joining and regrouping would shuffle
    every token of every post. Arrow splits on the same whitespace characters as ``patterns.SPACE``.
    """
    excluded_tokens = ["", *extra_stop_words]

    @arrow_udf("string")
    def lemmatize(texts: pa.Array) -> pa.Array:
        table = replacements.value
        token_lists = pc.utf8_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        lookup_indices = pc.index_in(tokens, value_set=table["token"].combine_chunks())
        lemmas = pc.coalesce(
            table["lemma"].combine_chunks().take(lookup_indices), tokens
        )
        drop_mask = pc.or_(
            pc.equal(lemmas, ""), pc.is_in(tokens, value_set=pa.array(excluded_tokens))
        )
        keep_mask = ~drop_mask.to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(keep_mask)])[
            token_lists.offsets.to_numpy()
        ]
        lemma_lists = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), lemmas.filter(keep_mask)
        )
        return pc.binary_join(lemma_lists, pa.scalar(" ", lemmas.type))

    return lemmatize
