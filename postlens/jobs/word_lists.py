"""Default word lists, so that the jobs can run with only the training and test post files as input."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, get, posexplode

from postlens.functions.tokens import whitespace_tokens
from postlens.operators.stop_words import builtin_stop_words
from postlens.schema import TABLE_SCHEMAS
from postlens.sources.tables import table_location

# Languages for which Spark ships a stop word list.
BUILTIN_LANGUAGES = (
    "danish dutch english finnish french german hungarian italian norwegian portuguese russian spanish swedish turkish"
).split()


def write_starter_tables(
    spark: SparkSession,
    folder: str,
    nouns: str | None = None,
    exceptions: str | None = None,
) -> None:
    """Write the input tables other than posts, using Spark's built-in stop word lists.

    ``nouns`` is a text file whose lines start with a noun. ``exceptions`` is a text file whose lines contain an
    irregular form followed by its lemmas. Without these files, no tokens are lemmatised. The language samples and
    glossary are created empty, so every language is reported as unknown. Existing tables are not overwritten.
    """
    tables = {
        "stop_words": builtin_stop_words(spark, BUILTIN_LANGUAGES),
        "term_stop_words": builtin_stop_words(spark, ["english"])
        .select("word")
        .distinct(),
    }
    tokens = whitespace_tokens("value")
    is_indented = col("value").startswith(" ")
    if nouns:
        lemmas = (
            spark.read.text(nouns)
            .filter(~is_indented)
            .select(get(tokens, 0).alias("lemma"))
        )
        tables["noun_lemmas"] = lemmas.dropna().distinct()
    if exceptions:
        exploded = spark.read.text(exceptions).select(
            get(tokens, 0).alias("form"), posexplode(tokens)
        )
        tables["noun_exceptions"] = exploded.filter("pos > 0").select(
            "form", col("col").alias("lemma")
        )
    for name in (
        "stop_words",
        "term_stop_words",
        "noun_lemmas",
        "noun_exceptions",
        "language_samples",
        "glossary",
    ):
        table = (
            tables[name]
            if name in tables
            else spark.createDataFrame([], TABLE_SCHEMAS[name])
        )
        table.write.parquet(table_location(folder, name))
