"""Exact word, symbol and repetition counts for texts."""

from __future__ import annotations

import numpy as np

from repoledger.llm.batches import split_bytes, offsets_to_parent_indices, segment_sums
from repoledger.llm.words import Words, is_code_point_start

SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

TEXT_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, phrase) AS n
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
               unnest(list_zip(words, words[2:], words[3:], true)) AS phrase
        FROM split
    )
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM windows, range(3) AS steps(step)
    WHERE n > 1
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words
FROM split LEFT JOIN repeats USING (doc_id)
"""
"""DuckDB equivalent of :func:`compute_text_counts` over the ``documents`` table."""

_WINDOW_WORDS = 3


def compute_text_counts(words: Words) -> dict[str, np.ndarray]:
    """Compute :data:`COUNT_COLUMNS` for each text from its words, split on ASCII whitespace.

    ``word_chars`` counts code points. ``n_dup_lines`` counts non-blank lines that equal an earlier
    line. ``n_repeat_words`` counts words covered by a repeated trigram, including its first
    occurrence.
    """
    is_symbol = np.zeros(len(words.data), bool)
    for symbol in SYMBOLS:
        is_symbol |= words.data == symbol
    word_bytes = segment_sums(words.ends - words.starts, words.offsets)
    counts = (
        words.counts,
        word_bytes
        - _count_marked(~is_code_point_start(words.data), words.text_offsets),
        _count_marked(is_symbol, words.text_offsets),
        _count_duplicate_lines(words),
        _count_repeated_words(words),
    )
    return dict(zip(COUNT_COLUMNS, counts, strict=True))


def _count_marked(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(mask).searchsorted(offsets))


def _factorize_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, int]:
    """Dictionary-encode byte spans, returning their codes and the distinct count (at least 1)."""
    spans_and_gaps = split_bytes(data, np.append(0, np.column_stack([starts, ends])))
    encoded = spans_and_gaps.take(
        np.arange(1, len(spans_and_gaps), 2)
    ).dictionary_encode()
    return encoded.indices.to_numpy(), max(len(encoded.dictionary), 1)


def _count_duplicate_lines(words: Words) -> np.ndarray:
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.append(words.text_offsets[:-1], newlines + 1))
    ends = np.sort(np.append(newlines, words.text_offsets[1:]))
    has_word = words.starts.searchsorted(ends) > words.starts.searchsorted(starts)
    line_codes, n_distinct = _factorize_spans(
        words.data, starts[has_word], ends[has_word]
    )
    text_indices = words.text_offsets.searchsorted(starts[has_word], "right") - 1
    keys = np.sort(text_indices * n_distinct + line_codes)
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] // n_distinct, minlength=len(words.counts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    word_codes, n_distinct = _factorize_spans(words.data, words.starts, words.ends)
    ngram_starts, offsets = words.windows(_WINDOW_WORDS)
    keys = offsets_to_parent_indices(offsets)
    for position in range(_WINDOW_WORDS):
        if keys.max(initial=0) >= 2**62 // n_distinct:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * n_distinct + word_codes[ngram_starts + position]
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = ngram_starts[
        order[np.append(duplicate_indices, duplicate_indices + 1)]
    ]
    is_covered = np.zeros(len(word_codes), bool)
    is_covered[repeated_starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return _count_marked(is_covered, words.offsets)
