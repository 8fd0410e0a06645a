"""Column expressions for tokenising and formatting text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.arrays import take_first, let

# Informal contractions that English word tokenisers split into two tokens after the third letter.
CONTRACTIONS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

_SPACE = r"\p{IsWhite_Space}"
_NOT_SPACE = r"\P{IsWhite_Space}"
_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def strip(text: Column, characters: str = _SPACE) -> Column:
    """Strip a regex character class (Unicode whitespace by default) from both ends of the text."""
    return F.regexp_replace(
        text, rf"\A[{characters}]++|(?<![{characters}])[{characters}]++\z", ""
    )


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or whitespace-only."""
    return text.isNull() | ~text.rlike(_NOT_SPACE)


def word_count(text: Column) -> Column:
    """Count the words in the text, delimited by Unicode whitespace."""
    return F.regexp_count(text, F.lit(f"{_NOT_SPACE}+"))


def tokenize_ascii(text: Column, split_contractions: bool = False) -> Column:
    """Lowercase the text and extract tokens of three or more ASCII letters or digits."""
    lowercased = F.lower(text)
    if split_contractions:
        contraction_start = (
            rf"(?<![a-z0-9])(?=(?:{'|'.join(CONTRACTIONS)})(?![a-z0-9]))"
        )
        lowercased = F.regexp_replace(lowercased, contraction_start + "(...)", "$1 ")
    return _extract_matches(lowercased, "[a-z0-9]{3,}")


def tokenize_unicode(text: Column) -> Column:
    """Lowercase the text and extract tokens of two or more Unicode letters, digits or underscores."""
    return _extract_matches(F.lower(text), f"{_WORD_CHARACTER}{{2,}}")


def extract_alpha_words(text: Column, min_length: int) -> Column:
    """Lowercase the text and extract whole words that contain only a-z and have at least ``min_length`` letters."""
    return F.filter(
        tokenize_unicode(text),
        lambda token: token.rlike(rf"\A[a-z]{{{min_length},}}\z"),
    )


def append_bigrams(tokens: Column) -> Column:
    """Return the tokens followed by their space-separated bigrams."""

    def with_bigrams(unigrams: Column) -> Column:
        shifted = F.slice(unigrams, 2, F.size(unigrams))
        return F.concat(
            unigrams,
            F.transform(
                shifted,
                lambda token, i: F.concat(F.get(unigrams, i), F.lit(" "), token),
            ),
        )

    return let(tokens, with_bigrams)


def normalise_names(names: Column, limit: int | None = None) -> Column:
    """Normalise each name to one lowercase token, keeping only ASCII letters and digits: 'Jo Va-Ru' becomes 'jovaru'.

    The array is truncated to ``limit`` names before cleaning. Names that are empty after cleaning are dropped.
    """
    tokens = F.transform(
        take_first(names, limit),
        lambda name: F.lower(F.regexp_replace(name, "[^a-zA-Z0-9]+", "")),
    )
    return F.filter(tokens, lambda token: token != "")


def repeat_and_join(parts: Iterable[tuple[Column, int]]) -> Column:
    """Repeat each text the given number of times and join with spaces, skipping empty strings."""
    return F.concat_ws(
        " ", *(F.array_remove(F.array_repeat(text, count), "") for text, count in parts)
    )


def truncate_for_display(text: Column, characters: int) -> Column:
    """Truncate the text and append an ellipsis, for display in reports."""
    return F.concat(F.substring(text, 1, characters), F.lit("..."))
