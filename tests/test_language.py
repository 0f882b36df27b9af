"""Tests for language detection. The text samples are synthetic."""

from postlens.operators import language
from postlens.queries.languages import detect_language, language_cross_validation
from tests.support import assert_matches_sql, create_df, rows


def detect(spark, samples, *texts, **options):
    detector = language.LanguageDetector.fit(
        create_df(spark, "lang string, sample_text string", samples)
    )
    df = create_df(spark, "i int, text string", enumerate(texts))
    return [lang for _, lang in rows(detector.detect(df, "text", **options))]


def test_detection_uses_full_text_and_ignores_urls(spark, either_join):
    samples = [("aa", "abab baba"), ("xx", "xyxy yxyx")]
    texts = (
        "ABBA",
        "ab " * 500 + "xy " * 600,
        "xy http://abab.abab/abab",
        "qq 12",
        "http://ab",
        None,
    )
    assert detect(spark, samples, *texts) == ["aa", "xx", "xx", "N/A", "N/A", "N/A"]


def test_long_text_without_spaces_is_not_truncated(spark, either_join):
    assert detect(
        spark,
        [("aa", "abab"), ("xx", "xyxy")],
        "ab" * 50_000 + "xy" * 60_000,
        "ab" * 50_000,
    ) == ["xx", "aa"]


def test_breaks_ties_by_smallest_language_code(spark, either_join):
    assert detect(spark, [("b", "same"), ("a", "same"), ("A", "123")], "same") == ["a"]


def test_handles_texts_without_words_and_non_bmp_letters(spark, either_join):
    samples = [("aa", "abab"), ("zh", "\U00020000\U00020001")]
    assert detect(spark, samples, None, "", "12") == ["N/A"] * 3
    assert detect(spark, samples, "\U00020001", "b") == ["zh", "aa"]


def test_broadcast_and_joined_profiles_match_reference_sql(spark, awkward, either_join):
    assert_matches_sql(detect_language(spark, awkward), awkward, "detect_language")


def test_returns_unknown_without_usable_samples(spark):
    assert detect(spark, [(None, "text"), ("en", "1")], "text", unknown="Unknown") == [
        "Unknown"
    ]


def test_distinguishes_thousands_of_languages(spark):
    text_by_lang = {
        f"l{i:04d}": chr(0x4E00 + i // 60) + chr(0x5E00 + i % 60) for i in range(3_000)
    }
    samples = [*text_by_lang.items(), ("twin", text_by_lang["l0007"])]
    expected = ["l0000", "l0007", "l1234", "l2999"]
    assert detect(spark, samples, *map(text_by_lang.get, expected), "abc") == [
        *expected,
        "N/A",
    ]


def test_cross_validation_accuracy_exceeds_95_percent(spark, sample):
    confusion = rows(language_cross_validation(spark, sample))
    assert sum(
        n for lang, detected, n, _ in confusion if lang == detected
    ) > 0.95 * sum(n for _, _, n, _ in confusion)
