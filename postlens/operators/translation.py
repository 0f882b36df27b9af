"""Word-by-word translation of cleaned posts into the main language, using a glossary join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
)

from postlens.functions.cleaning import clean_standard
from postlens.functions.patterns import SPACE
from postlens.functions.shapes import bigint, alias_columns
from postlens.operators.language import UNKNOWN_LANGUAGE, LanguageDetector
from postlens.plans.lookup import Lookup
from postlens.plans.staging import materialize, spread

MAIN_LANGUAGE = "en"

_WHITESPACE_AND_TOKEN_PATTERN = rf"([{SPACE}]*+)([^{SPACE}]*+)"


def _clean_glossary_entry(text_col: str) -> Column:
    return regexp_extract(
        clean_standard(text_col), rf"(?s)[^{SPACE}](?:.*[^{SPACE}])?", 0
    )


def build_translation_lookup(glossary: DataFrame) -> Lookup:
    """Build a ``(lang, word, main_word)`` lookup from each lowercased word to its most common translation.

    The lowest ``sense_no`` is used, with ties broken by the smallest ``main_word``. Both words are cleaned like
    posts and trimmed, and an entry is dropped if either ends up empty.
    """
    cleaned_cols = alias_columns(
        word=lower(_clean_glossary_entry("word")),
        main_word=_clean_glossary_entry("main_word"),
    )
    entries = glossary.select("lang", "sense_no", *cleaned_cols).filter(
        "word != '' AND main_word != ''"
    )
    primary_translation = F.min(struct("sense_no", "main_word"))["main_word"].alias(
        "main_word"
    )
    return Lookup.of(
        entries.groupBy("lang", "word").agg(primary_translation), ["lang", "word"]
    )


def translate(
    posts: DataFrame,
    detector: LanguageDetector,
    translations: Lookup,
    main_language: str = MAIN_LANGUAGE,
) -> DataFrame:
    """Replace ``post_text`` with ``lang``, ``translated_text``, ``n_translated`` and ``n_untranslated``.

    The text is cleaned with ``clean_standard`` before its language is detected. Each token of a foreign-language
    post is then replaced, in a single pass, with its most common translation. Whitespace and tokens missing from the
    glossary are preserved. Posts in the main language or an unknown one are only cleaned, and both counts are 0.
    ``split`` and ``row_id`` must uniquely identify a post.
    """
    other_cols = [column for column in posts.columns if column != "post_text"]
    cleaned = materialize(
        spread(posts).withColumn("post_text", clean_standard("post_text"))
    )
    languages = detector.detect(
        cleaned.select("split", "row_id", "post_text"), "post_text"
    )
    detected = materialize(cleaned.join(languages, ["split", "row_id"]))
    is_foreign = ~col("lang").isin(main_language, UNKNOWN_LANGUAGE)

    separators, tokens = (
        regexp_extract_all("post_text", lit(_WHITESPACE_AND_TOKEN_PATTERN), group)
        for group in (1, 2)
    )
    segments = posexplode(
        arrays_zip(separators.alias("gap"), tokens.alias("spelled"))
    ).alias("place", "piece")
    exploded = (
        detected.filter(is_foreign)
        .select(*other_cols, "lang", segments)
        .withColumn("word", lower("piece.spelled"))
    )
    translated_segment = concat(
        "piece.gap", coalesce("main_word", "piece.spelled")
    ).alias("text")
    aggs = alias_columns(
        translated_text=array_join(
            sort_array(collect_list(struct("place", translated_segment)))["text"], ""
        ),
        n_translated=count("main_word"),
        n_untranslated=count_if(col("main_word").isNull() & (col("word") != "")),
    )
    translated = translations.attach(exploded).groupBy(*other_cols, "lang").agg(*aggs)
    return translated.union(
        detected.filter(~is_foreign).select(
            *other_cols, "lang", "post_text", bigint(0), bigint(0)
        )
    )
