"""Language detection: Naive Bayes with equal priors over the character 1- to 3-grams of words.

N-grams never span words, so each distinct word is split into n-grams and scored once. A text's score is
then the sum of its word scores, which takes about 20x fewer rows than summing over its n-grams.

Profiles within the broadcast limit are broadcast, so no text is shuffled or materialized. Larger profiles stay in a
DataFrame that is joined to the words. Both strategies give the same result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    lit,
    ln,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from postlens.functions.cleaning import strip_links
from postlens.functions.shapes import alias_columns
from postlens.functions.tokens import letter_runs, word_grams
from postlens.operators.gram_table import TIE_TOLERANCE, NgramTable
from postlens.operators.holdout import with_stratified_folds
from postlens.plans.lookup import Lookup, get_broadcast_limit
from postlens.plans.numbering import rank_counts
from postlens.plans.staging import materialize, get_shuffle_partitions, spread

UNKNOWN_LANGUAGE = "N/A"

# Scores are stored in long format, but with this many languages per row, because summing columns is much faster.
_LANGUAGES_PER_ROW = 16


def _filter_valid_samples(samples: DataFrame) -> DataFrame:
    return spread(samples).dropna(subset=["lang", "sample_text"])


def _with_word_key(words: DataFrame) -> DataFrame:
    """Add a short ``_key`` for ``_word``. Grouping a long word's n-grams by the word itself would be quadratic."""
    return words.withColumn(
        "_key", expr("if(octet_length(_word) <= 64, _word, '#' || sha2(_word, 256))")
    )


def _explode_ngrams(words: DataFrame, partition_key: str) -> DataFrame:
    # Repartition explicitly: Spark sizes tasks by bytes, but this small input explodes into about 20x as many rows.
    repartitioned = words.repartition(
        get_shuffle_partitions(words.sparkSession), partition_key
    )
    return repartitioned.withColumn("gram", explode(word_grams("_word")))


def _count_ngrams(samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    words = samples.select(
        *by, "lang", explode(letter_runs("sample_text")).alias("_word")
    )
    ngrams = _explode_ngrams(words.groupBy(*by, "lang", "_word").count(), "_word")
    return ngrams.groupBy(*by, "lang", "gram").agg(F.sum("count").alias("n"))


def language_profiles(samples: DataFrame) -> DataFrame:
    """Return ``(lang, gram, n, log_prob)`` for each n-gram seen in a language, with add-one smoothing."""
    counts = materialize(_count_ngrams(_filter_valid_samples(samples)))
    vocab_size = counts.agg(count_distinct("gram")).scalar()
    totals = Lookup.of(
        counts.groupBy("lang").agg((F.sum("n") + vocab_size).alias("_total")), ["lang"]
    )
    log_prob = ln((col("n") + 1) / col("_total"))
    return totals.attach(counts).select("lang", "gram", "n", log_prob.alias("log_prob"))


@dataclass(frozen=True)
class LanguageDetector:
    """Detects the language of texts using fitted n-gram profiles."""

    profiles: "ShippedProfiles | JoinedProfiles"

    @classmethod
    def fit(cls, samples: DataFrame) -> "LanguageDetector":
        """Fit a detector on a DataFrame of ``(lang, sample_text)``."""
        spark = samples.sparkSession
        counts = Lookup.of(
            _count_ngrams(_filter_valid_samples(samples)), ["lang", "gram"]
        )
        if counts.n_rows and counts.fits_broadcast:
            arrow_counts = counts.table.toArrow()
            if NgramTable.bytes_for(arrow_counts) <= get_broadcast_limit(spark):
                return cls(
                    ShippedProfiles(
                        spark.sparkContext.broadcast(vars(NgramTable.of(arrow_counts)))
                    )
                )
        return cls(JoinedProfiles.of(counts.table))

    def detect(
        self,
        df: DataFrame,
        text: str,
        unknown: str = UNKNOWN_LANGUAGE,
        name: str = "lang",
    ) -> DataFrame:
        """Replace column ``text`` with the detected language of the whole text, ignoring links.

        Texts with no known n-grams are labelled ``unknown``.
        """
        texts = (
            spread(df).withColumn("_words", letter_runs(strip_links(text))).drop(text)
        )
        other_cols = [column for column in df.columns if column != text]
        return self.profiles.judge(texts).select(
            *other_cols, coalesce("_lang", lit(unknown)).alias(name)
        )


@dataclass(frozen=True)
class ShippedProfiles:
    """An :class:`NgramTable` broadcast as plain fields, so executors can deserialize it without importing the class."""

    fields: Broadcast

    def judge(self, texts: DataFrame) -> DataFrame:
        """Replace ``_words`` with the most likely ``_lang``, or null if no n-gram is known."""
        fields = self.fields

        @arrow_udf("string")
        def detect_language(words: pa.Array) -> pa.Array:
            return NgramTable(**fields.value).languages(words)

        return texts.withColumn("_lang", detect_language("_words")).drop("_words")


@dataclass(frozen=True)
class JoinedProfiles:
    """Join-based profiles: the log probability of every known n-gram per language, for any number of languages.

    Languages are split into ``n_groups`` groups of size ``width``. ``groups`` lists the codes in each ``_group``, and
    ``log_probs`` has one row per n-gram and group, with one column per position in the group. If key columns ``by``
    are given, such as ``fold``, both lookups hold separate profiles for each key.
    """

    by: tuple[str, ...]
    n_groups: int
    width: int
    groups: Lookup
    log_probs: Lookup

    @classmethod
    def of(cls, counts: DataFrame, by: Sequence[str] = ()) -> "JoinedProfiles":
        """Build profiles from materialized ``(lang, gram, n)`` counts, separately for each key in ``by``."""
        groups = _language_groups(counts, by)
        n_groups, width = (groups.measures[name] or 0 for name in ("n_groups", "width"))

        def build_log_prob(index: int) -> Column:
            count_expr = f"sum(if(lang = get(_codes, {index}), n, 0))"
            return expr(
                f"ln(({count_expr} + 1) / max(get(_totals, {index}))) AS _{index}"
            )

        keys = (*by, "_group", "gram")
        table = (
            groups.attach(_replicate_per_group(counts, n_groups))
            .groupBy(*keys)
            .agg(*map(build_log_prob, range(max(width, 1))))
        )
        return cls(tuple(by), n_groups, width, groups, Lookup.of(table, keys))

    def judge(self, texts: DataFrame) -> DataFrame:
        """Replace ``_words`` with the most likely ``_lang``, or null if no n-gram is known."""
        other_cols = [column for column in texts.columns if column != "_words"]
        if not self.n_groups:
            return texts.select(*other_cols, lit(None).cast("string").alias("_lang"))
        texts = materialize(texts.withColumn("_row", monotonically_increasing_id()))
        score_cols = [f"_{index}" for index in range(self.width)]
        join_keys = [*self.by, "_group", "_key"]
        sums = [F.sum(column).alias(column) for column in score_cols]
        words = texts.select(
            *other_cols, "_row", explode_outer("_words").alias("_word")
        )
        ngrams = _explode_ngrams(
            _with_word_key(words.select(*self.by, "_word").dropna().distinct()), "_key"
        )
        word_scores = Lookup.of(
            self.log_probs.attach(_replicate_per_group(ngrams, self.n_groups))
            .groupBy(*join_keys)
            .agg(*sums),
            join_keys,
        )
        text_scores = (
            word_scores.attach(
                _replicate_per_group(_with_word_key(words), self.n_groups)
            )
            .groupBy("_row", *other_cols, "_group")
            .agg(*sums)
        )
        scored = self.groups.attach(text_scores).withColumn(
            "_scores", array(*score_cols)
        )
        if self.n_groups > 1:
            sorted_groups = sort_array(
                collect_list(struct("_group", "_codes", "_scores"))
            )
            flattened = (
                flatten(array_compact(sorted_groups[field])).alias(field)
                for field in ("_codes", "_scores")
            )
            scored = scored.groupBy("_row", *other_cols).agg(*flattened)
        with_best_score = scored.withColumn("_best", array_max("_scores"))
        best_position = array_position(
            transform("_scores", lambda score: col("_best") - score <= TIE_TOLERANCE),
            True,
        )
        best_lang = when(
            col("_best").isNotNull(), get("_codes", best_position.cast("int") - 1)
        )
        return with_best_score.select(*other_cols, best_lang.alias("_lang"))


def _replicate_per_group(df: DataFrame, n_groups: int) -> DataFrame:
    return df.withColumn("_group", explode(sequence(lit(0), lit(n_groups - 1))))


def _language_groups(counts: DataFrame, by: Sequence[str]) -> Lookup:
    """Build a lookup of each group's sorted language ``_codes`` and their smoothed n-gram ``_totals``."""
    marginals = counts.groupingSets(
        [[*by, "lang"], [*by, "gram"]], *by, "lang", "gram"
    ).agg(F.sum("n").alias("n"))
    lang_total = when(col("lang").isNotNull(), struct("lang", "n"))
    aggs = alias_columns(
        ordered=sort_array(collect_list(lang_total)), n_grams=count("gram")
    )
    group_starts = posexplode(
        sequence(lit(1), size("ordered"), lit(_LANGUAGES_PER_ROW))
    ).alias("_group", "start")
    group_langs = F.slice("ordered", col("start"), _LANGUAGES_PER_ROW)
    groups = (
        marginals.groupBy(*by)
        .agg(*aggs)
        .filter("n_grams > 0")
        .select("*", group_starts)
    )
    totals = transform(group_langs["n"], lambda total: total + col("n_grams"))
    table = groups.select(
        *by, "_group", *alias_columns(_codes=group_langs["lang"], _totals=totals)
    )
    return Lookup.of(
        table,
        [*by, "_group"],
        n_groups=F.max("_group") + 1,
        width=F.max(size("_codes")),
    )


def language_counts(
    posts: DataFrame, detector: LanguageDetector, unknown: str = UNKNOWN_LANGUAGE
) -> DataFrame:
    """Count rows per split and detected language, ranked within each split."""
    detected = detector.detect(posts.select("split", "post_text"), "post_text", unknown)
    counts = detected.groupBy("split", "lang").agg(count("*").alias("n_rows"))
    return rank_counts(counts, "lang", "n_rows", within=["split"])


def cross_validate(samples: DataFrame, n_folds: int = 5) -> DataFrame:
    """Return the confusion matrix ``(lang, detected, n_samples, share)`` of out-of-fold predictions.

    N-grams are counted once per fold, and the counts are reused to fit the detectors of all other folds.
    """
    valid_samples = _filter_valid_samples(samples).select(
        "sample_id", "lang", "sample_text"
    )
    with_folds = with_stratified_folds(
        valid_samples, n_folds, by="lang", order="sample_id"
    )
    other_folds = array_remove(sequence(lit(0), lit(n_folds - 1)), col("fold"))
    counts = _count_ngrams(with_folds, ["fold"]).withColumn(
        "fold", explode(other_folds)
    )
    detector = LanguageDetector(JoinedProfiles.of(materialize(counts), ["fold"]))
    detected = detector.detect(with_folds, "sample_text", name="detected")
    confusion = detected.groupBy("lang", "detected").agg(count("*").alias("n_samples"))
    return confusion.withColumn(
        "share", col("n_samples") / F.sum("n_samples").over(Window.partitionBy("lang"))
    )
