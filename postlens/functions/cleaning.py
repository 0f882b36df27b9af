"""Text cleaners. Each removes all of its matches in one pass, inserts no replacement and preserves nulls."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_replace, replace, trim

from postlens.errors import InputError
from postlens.functions import patterns

Cleaner = Callable[[Column | str], Column]


def remove_pattern(text: Column | str, pattern: str) -> Column:
    """Remove every match of a Java regular expression."""
    return regexp_replace(text, pattern, "")


def strip_links(text: Column | str) -> Column:
    """Remove lowercase ``http`` and the rest of its token. The result is referred to as a post's *bare text*."""
    return remove_pattern(text, patterns.LINK)


def strip_escaped_links(text: Column | str) -> Column:
    """Remove a JSON-escaped slash and the rest of its token."""
    return remove_pattern(text, patterns.ESCAPED_LINK)


def strip_mentions(text: Column | str, bare: bool = False) -> Column:
    """Remove ``@handle`` mentions. If ``bare`` is set, also remove a standalone ``@``."""
    return remove_pattern(text, patterns.BARE_MENTION if bare else patterns.MENTION)


def strip_entities(text: Column | str, greedy: bool = False) -> Column:
    """Remove ``&amp;``. If ``greedy`` is set, remove any ``&`` and the rest of its token."""
    return (
        remove_pattern(text, patterns.ENTITY) if greedy else replace(text, lit("&amp;"))
    )


def strip_escaped_newlines(text: Column | str) -> Column:
    """Remove each literal backslash followed by ``n``. Actual line breaks are preserved."""
    return replace(text, lit("\\n"))


def strip_escapes(text: Column | str) -> Column:
    """Remove ``&amp;`` and escaped newlines in one pass, so removing one cannot create a match for the other."""
    return remove_pattern(text, patterns.ESCAPES)


def strip_non_word(text: Column | str) -> Column:
    """Keep only letters, numbers, underscores and whitespace."""
    return remove_pattern(text, patterns.NON_WORD)


def strip_digits(text: Column | str) -> Column:
    """Remove ASCII digits."""
    return remove_pattern(text, patterns.DIGIT)


def strip_emoji(text: Column | str, wide: bool = False) -> Column:
    """Remove common emoji. ``wide`` also removes most symbols and all Chinese, Japanese and Korean text."""
    return remove_pattern(text, patterns.WIDE_EMOJI if wide else patterns.EMOJI)


def lowercase(text: Column | str) -> Column:
    """Convert to lowercase using full Unicode case mapping."""
    return lower(text)


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return trim(regexp_replace(text, patterns.SPACE_RUN, " "))


@dataclass(frozen=True)
class _Chain:
    cleaners: tuple[Cleaner, ...]

    def __call__(self, text: Column | str) -> Column:
        return reduce(lambda cleaned, cleaner: cleaner(cleaned), self.cleaners, text)


def chain(*cleaners: Cleaner) -> Cleaner:
    """Compose ``cleaners`` from left to right into a cleaner that builds one nested expression."""
    return _Chain(cleaners)


_STEPS_BY_NAME = {
    step.__name__: step
    for step in (
        remove_pattern,
        strip_links,
        strip_escaped_links,
        strip_mentions,
        strip_entities,
        strip_escaped_newlines,
        strip_escapes,
        strip_non_word,
        strip_digits,
        strip_emoji,
        lowercase,
        normalize_whitespace,
    )
}


def serialize_cleaner(cleaner: Cleaner) -> list[dict]:
    """Serialize a cleaner to an ordered list of steps and their options, for :func:`deserialize_cleaner`."""
    if isinstance(cleaner, _Chain):
        return [step for child in cleaner.cleaners for step in serialize_cleaner(child)]
    partial_fn = partial(cleaner)
    if partial_fn.args or partial_fn.func not in _STEPS_BY_NAME.values():
        raise InputError(
            f"{cleaner!r} cannot be saved; build it from the steps in {__name__} with chain and partial"
        )
    return [{"step": partial_fn.func.__name__, "options": partial_fn.keywords}]


def deserialize_cleaner(steps: Iterable[dict]) -> Cleaner:
    """Rebuild a cleaner from the output of :func:`serialize_cleaner`."""
    return chain(
        *(partial(_STEPS_BY_NAME[step["step"]], **step["options"]) for step in steps)
    )


# Step order affects the result. Emoji are not word characters, so strip_non_word removes them.
clean_standard = chain(
    strip_links,
    strip_escaped_links,
    strip_mentions,
    strip_entities,
    strip_escaped_newlines,
    strip_non_word,
    strip_digits,
)

# This cleaner only removes the "@" from mentions, so handles remain as plain words.
clean_lowercase = chain(
    strip_links,
    partial(strip_entities, greedy=True),
    strip_escaped_newlines,
    strip_non_word,
    lowercase,
    strip_digits,
    partial(strip_emoji, wide=True),
)

clean_no_reposts = chain(
    partial(strip_mentions, bare=True),
    partial(strip_emoji, wide=True),
    strip_escapes,
    strip_links,
    strip_escaped_links,
    normalize_whitespace,
)

clean_light = chain(
    strip_links, strip_escaped_links, strip_mentions, strip_escapes, strip_emoji
)

# Individual cleaning rules, keyed by the name used in reports.
RULES: dict[str, Cleaner] = {
    "link": strip_links,
    "escaped_link": strip_escaped_links,
    "entity": partial(strip_entities, greedy=True),
    "amp": strip_entities,
    "mention": strip_mentions,
    "bare_mention": partial(strip_mentions, bare=True),
    "escaped_newline": strip_escaped_newlines,
    "non_word": strip_non_word,
    "digit": strip_digits,
    "emoji": strip_emoji,
    "wide_emoji": partial(strip_emoji, wide=True),
    "white_space": normalize_whitespace,
}
