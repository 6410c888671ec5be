r"""Vectorized pre-tokenization of text batches for a byte-level tokenizer.

Boundaries are derived from the classes of adjacent characters and match those of this regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import functools
import itertools
import re
import sys
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import tokenizers

from thermopeak.llm.arrays import to_binary_array, flatten_bytes

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@functools.cache
def character_classes() -> np.ndarray:
    """Return the class of every code point, using the ``tokenizers`` library's Unicode version."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, complement in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        class_filter = tokenizers.normalizers.Replace(tokenizers.Regex(complement), "")
        classes[_to_code_points(class_filter.normalize_str(all_chars))] = char_class
    return classes


def split_pretokens(
    texts: pa.Array, classes: np.ndarray, special_tokens: Collection[str]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded UTF-8 pre-tokens of all texts and each text's offset into them.

    Each special token is a single pre-token, and the text on either side is split independently.
    """
    data, byte_offsets = flatten_bytes(texts)
    joined = str(data, "utf-8")
    char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    text_offsets = np.searchsorted(char_starts, byte_offsets)
    special_spans = _find_special_spans(joined, text_offsets, special_tokens)

    hard_breaks = np.zeros(len(joined) + 1, bool)
    hard_breaks[text_offsets] = True
    hard_breaks[list(itertools.chain(*special_spans))] = True
    code_points = _to_code_points(joined)
    boundaries = _find_boundaries(code_points, classes[code_points], hard_breaks)
    for start, end in special_spans:
        boundaries[start + 1 : end] = False

    starts = char_starts[boundaries]
    return to_binary_array(data, starts).dictionary_encode(), np.searchsorted(
        starts, byte_offsets
    )


def _find_boundaries(
    code_points: np.ndarray, classes: np.ndarray, hard_breaks: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token start positions. No rule matches across ``hard_breaks``."""
    boundaries = hard_breaks.copy()
    # Split off the last whitespace character before a word. A plain space attaches to the word.
    precedes_word = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~hard_breaks[1:-1]
    )
    boundaries[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    boundaries[:-2] |= precedes_word

    apostrophes = np.flatnonzero((code_points == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~hard_breaks[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True
    return boundaries


def _find_special_spans(
    joined: str, text_offsets: np.ndarray, special_tokens: Collection[str]
) -> list[tuple[int, int]]:
    present = sorted(
        (token for token in special_tokens if token in joined), key=len, reverse=True
    )
    if not present:
        return []
    pattern = re.compile("|".join(map(re.escape, present)))
    bounds = itertools.pairwise(text_offsets)
    return [
        match.span()
        for start, end in bounds
        for match in pattern.finditer(joined, start, end)
    ]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
