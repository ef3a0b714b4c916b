"""Per-text counts and ratio features used for quality scoring."""

import numpy as np

from postkin.llm.buffers import GOLDEN_RATIO_64, Spans, Texts, mix64, in_byte_range

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURE_COLUMNS = (
    "n_words",
    "word_length",
    "line_length",
    "symbol_share",
    "punctuation_share",
    "capital_share",
    "digit_share",
    "dup_line_share",
    "repeat_share",
)


def compute_text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Compute all `COUNT_COLUMNS` and `FEATURE_COLUMNS` for each text. Ratios with a zero denominator are 0."""
    data, words = texts.data, texts.words()
    n_words = words.counts()
    word_bytes = np.bincount(
        words.owners(), words.ends - words.starts, len(texts)
    ).astype(np.int64)
    word_chars = word_bytes - texts.count(in_byte_range(data, "\x80", "\xbf"))
    is_uppercase = in_byte_range(data, "A", "Z")
    is_digit = in_byte_range(data, "0", "9")
    is_punctuation = in_byte_range(data, "!", "~") & ~(
        is_uppercase | is_digit | in_byte_range(data, "a", "z")
    )
    n_symbols = texts.count(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    )
    n_lines, n_dup_lines = _count_lines(texts, words)
    n_repeat_words = _count_repeated_ngram_words(texts, words)
    char_denominator, line_denominator, word_denominator = (
        np.maximum(count, 1) for count in (word_chars, n_lines, n_words)
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "word_length": word_chars / word_denominator,
        "line_length": n_words / line_denominator,
        "symbol_share": n_symbols / char_denominator,
        "punctuation_share": texts.count(is_punctuation) / char_denominator,
        "capital_share": texts.count(is_uppercase) / char_denominator,
        "digit_share": texts.count(is_digit) / char_denominator,
        "dup_line_share": n_dup_lines / line_denominator,
        "repeat_share": n_repeat_words / word_denominator,
    }


def _count_lines(texts: Texts, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's lines that contain a word, and how many of those duplicate an earlier line."""
    lines = texts.lines()
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_indices = lines.owners()[has_words]
    _, first_indices = np.unique(
        _salt_hashes_by_text(
            texts.hashes(lines.starts[has_words], lines.ends[has_words]), text_indices
        ),
        return_index=True,
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return n_lines, n_lines - np.bincount(
        text_indices[first_indices], minlength=len(texts)
    )


def _count_repeated_ngram_words(texts: Texts, words: Spans) -> np.ndarray:
    """Count each text's words covered by an n-gram of `REPEAT_WORDS` words that repeats within that text."""
    word_hashes = texts.hashes(words.starts, words.ends)
    text_indices = words.owners()
    starts = np.flatnonzero(
        text_indices[REPEAT_WORDS - 1 :] == text_indices[: 1 - REPEAT_WORDS]
    )
    ngram_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(REPEAT_WORDS):
        ngram_hashes = ngram_hashes * GOLDEN_RATIO_64 + word_hashes[starts + offset]
    ngram_hashes = _salt_hashes_by_text(ngram_hashes, text_indices[starts])
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WORDS):
        is_covered[repeated_starts + offset] = True
    return np.bincount(text_indices[is_covered], minlength=len(texts))


def _salt_hashes_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index so that they only match within the same text."""
    return (
        hashes
        ^ mix64(np.arange(text_indices.max(initial=0) + 1, dtype=np.uint64))[
            text_indices
        ]
    )
