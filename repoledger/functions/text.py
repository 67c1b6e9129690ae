"""Case folding and word matching.

A word is a maximal run of Unicode letters and decimal digits. Case folding is ASCII-only, so it
never changes the length of a string or conflates names that the site treats as distinct.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_CHARACTERS = r"\p{L}\p{Nd}"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the letters A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_keyword(keyword: str) -> str:
    """Apply :func:`ascii_lower` to a Python string."""
    return keyword.translate(_ASCII_LOWER)


def words(text: Column | str) -> Column:
    """Tokenize text into ASCII-lowercased words, preserving their order."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(f"[{_WORD_CHARACTERS}]+"), 0)


def extract_keywords(text: Column | str, keywords: Collection[str]) -> Column:
    """Extract the :func:`words` that match a keyword. Much cheaper than tokenizing the whole text."""
    matches = F.regexp_extract_all(
        text, F.lit(_build_whole_word_pattern(_build_keyword_pattern(keywords)))
    )
    return F.transform(matches, lambda word: ascii_lower(word))


def first_keyword_offset(text: Column | str, keywords: Collection[str]) -> Column:
    """Return the zero-based code point offset of the first whole-word keyword match, or null if none."""
    pattern = _build_whole_word_pattern(_build_keyword_pattern(keywords))
    prefix = F.split(text, pattern, 2)[0]
    separator_length = F.length(F.regexp_extract(text, pattern, 0)) - F.length(
        F.regexp_extract(text, pattern, 1)
    )
    return F.when(F.rlike(text, F.lit(pattern)), F.length(prefix) + separator_length)


def has_phrase(text: Column | str, phrase: Sequence[str]) -> Column:
    """Check whether the words in ``phrase`` appear consecutively in the text."""
    phrase_pattern = f"[^{_WORD_CHARACTERS}]+".join(
        _build_keyword_pattern([word]) for word in phrase
    )
    return F.rlike(text, F.lit(_build_whole_word_pattern(phrase_pattern)))


def split_words(text: str) -> list[str]:
    """Apply :func:`words` to a Python string."""
    runs = groupby(
        normalize_keyword(text), key=lambda char: char.isalpha() or char.isdecimal()
    )
    return ["".join(run) for is_word, run in runs if is_word]


def sql_literal(text: str) -> str:
    """Quote and escape a Python string as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_keyword_pattern(keywords: Collection[str]) -> str:
    """Build a regex alternation of the keywords.

    Non-alphanumeric keywords can never match a word and are dropped, so no escaping is needed.
    """
    valid_keywords = (
        keyword
        for keyword in keywords
        if split_words(keyword) == [normalize_keyword(keyword)]
    )
    return "|".join(valid_keywords) or "(?!)"


def _build_whole_word_pattern(pattern: str) -> str:
    # Consume the separator, since Java's lookbehind sees only one surrogate of a letter above U+FFFF.
    return f"(?i)(?:^|[^{_WORD_CHARACTERS}])({pattern})(?![{_WORD_CHARACTERS}])"
