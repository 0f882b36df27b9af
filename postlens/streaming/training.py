"""Incrementally train a word-count Naive Bayes model on a stream of labelled posts.

Only the counts are stored. Every weight depends on totals that each batch changes, so storing
weights would mean rewriting the whole vocabulary for every batch; :func:`get_current_model` derives them on read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.shapes import explode_rows, alias_columns
from postlens.models.bayes import log_prior, smoothed_log_share
from postlens.operators.features import WORDS, materialize_bags, term_label_counts
from postlens.operators.lexicon import Lexicon
from postlens.operators.recipes import LIGHT
from postlens.schema import LABELS
from postlens.sources.store import Commit, Snapshot
from postlens.streaming.runner import increment_counts, start


def train_bayes(
    posts: DataFrame,
    lexicon: Lexicon,
    stop_terms: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Preprocess each batch of posts with the light recipe and update the model stored at ``output``."""

    def update_model(commit: Commit, batch_df: DataFrame) -> None:
        bags, label_sizes = materialize_bags(
            LIGHT.training_examples(batch_df, lexicon), WORDS
        )
        increment_counts(
            commit, "term_counts", term_label_counts(bags, stop_terms), ["term"]
        )
        prev_sizes = commit.notes.get("label_sizes", {})
        commit.notes["label_sizes"] = {
            label: prev_sizes.get(label, 0) + size
            for label, size in label_sizes.items()
        }

    return start(
        posts.select("row_id", "post_text", "label"), output, update_model, every
    )


def get_current_model(snapshot: Snapshot) -> DataFrame:
    """Return ``(label, term, n, weight, bias)`` for each label and each term seen so far."""
    term_counts = snapshot.read("term_counts")
    label_sizes = snapshot.notes["label_sizes"]
    totals = term_counts.agg(
        *alias_columns(n_terms=count("*"), **{x: F.sum(f"n_{x}") for x in LABELS})
    ).first()
    rows = (
        {
            "label": label,
            "term": col("term"),
            "n": col(f"n_{label}"),
            "weight": smoothed_log_share(
                col(f"n_{label}"), totals[label] or 0, totals.n_terms
            ),
            "bias": lit(
                log_prior(label, label_sizes) if label_sizes[label] else None
            ).cast("double"),
        }
        for label in LABELS
    )
    return term_counts.select(explode_rows(rows)).dropna(subset="bias")
