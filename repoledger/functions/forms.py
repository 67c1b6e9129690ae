"""Byte-exact decoding of ``application/x-www-form-urlencoded`` bodies."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin-1 maps each byte to one character, which lets string functions work on raw bytes.
_LATIN_1 = "ISO-8859-1"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def is_malformed_form(body: Column) -> Column:
    """Check whether a binary body contains a percent sign not followed by two hex digits."""
    return F.decode(body, _LATIN_1).rlike("%(?![0-9A-Fa-f]{2})")


def extract_form_field(body: Column, name: str) -> Column:
    """Return the decoded bytes of the first field called ``name``, or empty bytes if it is missing."""
    name_pattern = "".join(
        f"(?:{re.escape(char)}|%(?i:{ord(char):02x}))" for char in name
    )
    value = F.regexp_extract(
        F.decode(body, _LATIN_1), rf"(?:^|&){name_pattern}(?:=([^&]*))?(?:&|\z)", 1
    )
    return _evaluate_once(value, _url_decode)


def _url_decode(value: Column) -> Column:
    """Use the fast built-in decoder, or decode bytewise if it may have replaced or re-encoded a byte."""

    def apply_fallback(decoded: Column) -> Column:
        is_ascii = F.octet_length(value) == F.length(value)
        is_lossless = is_ascii & ~decoded.contains(_REPLACEMENT_CHARACTER)
        return F.when(is_lossless, decoded.cast("binary")).otherwise(
            _url_decode_bytewise(value)
        )

    return _evaluate_once(F.try_url_decode(value), apply_fallback)


def _url_decode_bytewise(value: Column) -> Column:
    def unescape(segment: Column, index: Column) -> Column:
        decoded_char = F.decode(F.unhex(F.substring(segment, 1, 2)), _LATIN_1)
        return F.when(index == 0, segment).otherwise(
            F.concat(decoded_char, F.substr(segment, F.lit(3)))
        )

    segments = F.split(F.translate(value, "+", " "), "%")
    return F.encode(F.array_join(F.transform(segments, unescape), ""), _LATIN_1)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), func)[0]
