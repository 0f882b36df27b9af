"""Analyses of a recipe's Naive Bayes model that require multiple fits or multiple evaluation methods."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, count_if, lit

from postlens.corpus import Corpus
from postlens.functions.fields import extract_event, merged_label
from postlens.functions.shapes import explode_rows, bigint, union_with_tag
from postlens.models import bayes
from postlens.models.variants import ModelVariant, VariantModels
from postlens.operators import metrics
from postlens.operators.features import to_bags
from postlens.operators.holdout import with_stratified_folds
from postlens.operators.recipes import Recipe, to_raw_examples
from postlens.plans.concurrency import run_concurrently
from postlens.plans.numbering import top_n_per_group
from postlens.plans.staging import materialize, spread

_OVERALL_METRICS = ("n_test", "accuracy", "f1_fake", "f1_real")
_GROUP_METRICS = ("n_test", *metrics.COUNT_METRICS, "accuracy", "f1_fake")


def predict_with_bayes(corpus: Corpus, recipe: Recipe) -> DataFrame:
    """Fit Naive Bayes and return every test post with its merged label, both class scores and its prediction."""
    model, test_bags = run_concurrently(
        corpus.spark,
        lambda: bayes.fit_multinomial(corpus.training_set(recipe)),
        lambda: corpus.test_bags(recipe),
    )
    return model.predict(test_bags)


def top_discriminative_terms(
    corpus: Corpus, recipe: Recipe, limit: int = 50
) -> DataFrame:
    """Return the top ``limit`` terms per label by log ratio, with their document frequency."""
    training = corpus.training_set(recipe)
    log_ratios = bayes.log_ratios(bayes.fit_multinomial(training))
    top_terms = top_n_per_group(
        log_ratios,
        ["label"],
        [F.round("log_ratio", 9).desc(), "term"],
        limit,
        "term_rank",
    )
    doc_frequencies = training.vocabulary.select("term", "df")
    return doc_frequencies.join(broadcast(top_terms), "term").select(
        "label", "term_rank", "term", "log_ratio", "df"
    )


def confident_errors(corpus: Corpus, recipe: Recipe, limit: int = 50) -> DataFrame:
    """Return the ``limit`` most confidently misclassified test posts per true label, with their raw text."""
    errors = metrics.confident_errors(predict_with_bayes(corpus, recipe), limit)
    texts = corpus.test.select("row_id", "post_text")
    return texts.join(broadcast(errors), "row_id").select(
        "label", "error_rank", "row_id", "post_text", "margin"
    )


def metrics_by_event(corpus: Corpus, recipe: Recipe) -> DataFrame:
    """Compute test metrics per event, and flag whether each event appears in the training posts."""
    model = bayes.fit_multinomial(corpus.training_set(recipe))
    posts = corpus.test.dropna(subset=["label", "image_ids"])
    predictions = model.predict(
        to_bags(recipe.test_examples(posts, corpus.lexicon, [extract_event()]))
    )
    train_events = corpus.train.select(
        extract_event(), lit(True).alias("seen_in_training")
    ).distinct()
    event_metrics = metrics.compute_metrics(
        predictions, *_GROUP_METRICS, by=["event"]
    ).join(train_events, "event", "left")
    return event_metrics.fillna(False, "seen_in_training").select(
        "event", "seen_in_training", *_GROUP_METRICS
    )


def metrics_by_language(corpus: Corpus, recipe: Recipe) -> DataFrame:
    """Compute test metrics per detected language."""
    texts = corpus.test.dropna(subset="label").select("row_id", "post_text")
    predictions, languages = run_concurrently(
        corpus.spark,
        lambda: predict_with_bayes(corpus, recipe),
        lambda: corpus.language_detector.detect(texts, "post_text"),
    )
    return metrics.compute_metrics(
        predictions.join(languages, "row_id"), *_GROUP_METRICS, by=["lang"]
    )


def image_verdicts(corpus: Corpus, recipe: Recipe) -> DataFrame:
    """Classify each test image by majority vote over the predictions for the posts that contain it."""
    post_images = corpus.test.select("row_id", "image_ids")
    return metrics.image_verdicts(
        predict_with_bayes(corpus, recipe).join(post_images, "row_id")
    )


def pruning_sweep(
    corpus: Corpus, recipe: Recipe, limits: Sequence[int] = (5, 10, 20, 100)
) -> DataFrame:
    """Compute test metrics for each maximum document frequency in ``limits``, given as a percentage of the examples."""
    bags = materialize(to_bags(corpus.training_examples(recipe)))
    models = VariantModels.fit(
        bags, corpus.table("term_stop_words"), [ModelVariant(limit) for limit in limits]
    )
    rows = (
        {"max_df_percent": limit, "n_terms": bigint(fit.n_terms)}
        | metrics.measures(*_OVERALL_METRICS, of=fit.prediction)
        for limit, fit in zip(limits, models.fits, strict=True)
    )
    return models.predict(corpus.test_bags(recipe)).agg(explode_rows(rows))


def cross_validate(corpus: Corpus, recipe: Recipe, n_folds: int = 5) -> DataFrame:
    """Compute accuracy on each non-empty stratified fold, fitting the vocabulary and model on the other folds only."""
    bags = with_stratified_folds(
        materialize(to_bags(corpus.training_examples(recipe))), n_folds
    )
    variants = [
        ModelVariant(recipe.max_df_percent, col("fold") != fold)
        for fold in range(n_folds)
    ]
    models = VariantModels.fit(bags, corpus.table("term_stop_words"), variants)

    def select_by_fold(values: Iterable[Column]) -> Column:
        return array(*values)[col("fold")]

    held_out = models.predict(bags).withColumn(
        "prediction", select_by_fold(col(fit.prediction) for fit in models.fits)
    )
    return metrics.compute_metrics(held_out, "n_test", "accuracy", by=["fold"]).select(
        "fold",
        select_by_fold(bigint(fit.n_examples) for fit in models.fits).alias("n_train"),
        select_by_fold(bigint(fit.n_terms) for fit in models.fits).alias("n_terms"),
        col("n_test").alias("n_held"),
        "accuracy",
    )


def cleaning_effect(corpus: Corpus, recipe: Recipe) -> DataFrame:
    """Evaluate one model on raw and preprocessed test text, and count the predictions that differ."""
    model = bayes.fit_multinomial(corpus.training_set(recipe))
    posts = spread(corpus.test).select("row_id", "post_text", merged_label())
    text_variants = {
        "raw": to_raw_examples(posts),
        "prepared": recipe.prepare(posts, corpus.lexicon),
    }
    predictions = model.predict(to_bags(union_with_tag("test_text", text_variants)))
    pivoted = (
        predictions.groupBy("row_id", "label")
        .pivot("test_text", list(text_variants))
        .agg(F.max("prediction"))
    )
    rows = (
        {
            "test_text": variant,
            "n_test": count("label"),
            "n_flipped": count_if(col(variant) != col("raw")),
        }
        | metrics.measures(*_OVERALL_METRICS, of=variant)
        for variant in text_variants
    )
    return pivoted.agg(explode_rows(rows))
