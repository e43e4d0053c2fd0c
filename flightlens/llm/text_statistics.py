"""Language-agnostic features that separate prose from low-quality text: length, character classes and repetition.

None of the features keeps growing with text length, so a book is comparable to the articles a model was trained on.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightlens.llm.batches import decoded
from flightlens.llm.words import WordBatch

_CHARACTER_KINDS = (
    "lower upper digit space stop comma exclamation punctuation symbol other".split()
)
_KIND_BY_CHARACTER = {
    ".": "stop",
    "。": "stop",
    ",": "comma",
    "!": "exclamation",
    "?": "exclamation",
}
_KIND_BY_CATEGORY = {
    "L": "lower",
    "M": "lower",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}

# Word repetition increases with text length, so it is counted within fixed windows of this many words.
_REPETITION_WINDOW_WORDS = 256

STATISTIC_NAMES = (
    "brevity",
    "line_brevity",
    "log_word_length",
    *(f"{kind}_share" for kind in _CHARACTER_KINDS),
    "short_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_line_share",
)


def _kind(character: str) -> int:
    if character.isspace() or character.isupper():
        return _CHARACTER_KINDS.index("space" if character.isspace() else "upper")
    category_kind = _KIND_BY_CATEGORY.get(unicodedata.category(character)[0], "other")
    return _CHARACTER_KINDS.index(_KIND_BY_CHARACTER.get(character, category_kind))


def _character_counts(texts: pa.Array) -> np.ndarray:
    """Count the characters of each kind in each text."""
    strings = decoded(texts)
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<i4")
    code_point_counts = np.bincount(code_points)
    kind_lookup = np.zeros(len(code_point_counts), np.uint8)
    kind_lookup[code_point_counts > 0] = [
        _kind(chr(code_point)) for code_point in np.flatnonzero(code_point_counts)
    ]
    kinds_per_text = np.split(
        kind_lookup[code_points], np.cumsum([len(string) for string in strings])[:-1]
    )
    return np.array(
        [
            np.bincount(kinds, minlength=len(_CHARACTER_KINDS))
            for kinds in kinds_per_text
        ]
    )


def _count_group_items(
    groups: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (group, item) pairs and their counts as three parallel arrays."""
    cardinality = int(items.max(initial=0)) + 1
    keys, counts = np.unique(groups * cardinality + items, return_counts=True)
    return *np.divmod(keys, cardinality), counts


def _word_repetitions(words: WordBatch) -> np.ndarray:
    """Return each text's top-word, repeated-word and repeated-bigram counts, summed over its windows."""
    (distinct, codes), is_window_start = (
        words.vocabulary(),
        words.positions() % _REPETITION_WINDOW_WORDS == 0,
    )
    window_ids = np.cumsum(is_window_start) - 1
    window_to_text = words.owners()[is_window_start]
    bigram_starts = np.flatnonzero(words.remaining() > 1)
    word_windows, _, word_counts = _count_group_items(window_ids, codes)
    bigram_windows, _, bigram_counts = _count_group_items(
        window_ids[bigram_starts],
        codes[bigram_starts] * np.int64(len(distinct)) + codes[bigram_starts + 1],
    )
    top_word_counts = np.zeros(len(window_to_text), np.int64)
    np.maximum.at(top_word_counts, word_windows, word_counts)
    metrics = [
        (window_to_text, top_word_counts),
        (window_to_text[word_windows], word_counts - 1),
        (window_to_text[bigram_windows], bigram_counts - 1),
    ]
    return np.array(
        [
            np.bincount(text_indices, counts, len(words.counts))
            for text_indices, counts in metrics
        ]
    )


def _repeated_line_share(lines: WordBatch) -> np.ndarray:
    """Return the fraction of each text's bytes in lines that duplicate one of its earlier lines."""
    distinct, codes = lines.vocabulary()
    text_indices, line_codes, counts = _count_group_items(lines.owners(), codes)
    repeated_bytes = np.bincount(
        text_indices,
        (counts - 1) * pc.binary_length(distinct).to_numpy()[line_codes],
        len(lines.counts),
    )
    return repeated_bytes / np.maximum(np.diff(lines.offsets), 1)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of features over each full text, in `STATISTIC_NAMES` order.

    Shares are square-root transformed to stabilise variance, so small and large shares have similar sampling noise.
    """
    words = WordBatch(texts)
    lines = WordBatch(texts, b"\r\n")
    char_counts = _character_counts(texts)
    n_chars = char_counts.sum(axis=1)
    n_words = np.maximum(words.counts, 1)
    mean_word_length = (
        n_chars - char_counts[:, _CHARACTER_KINDS.index("space")]
    ) / n_words
    brevity_scores = (
        np.array([1 + words.counts, 1 + words.counts / np.maximum(lines.counts, 1)])
        ** -0.25
    )
    shares = [
        *(char_counts.T / np.maximum(n_chars, 1)),
        np.bincount(words.owners(), words.ends - words.starts <= 3, len(texts))
        / n_words,
        *(_word_repetitions(words) / n_words),
        _repeated_line_share(lines),
    ]
    return np.column_stack(
        [*brevity_scores, np.log1p(mean_word_length), *np.sqrt(shares)]
    )
