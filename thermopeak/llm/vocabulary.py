"""A byte-level BPE vocabulary, and the merging of words into its pieces."""

import heapq
import json
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thermopeak.llm.arrays import flatten_bytes, to_list_array, lengths_to_offsets
from thermopeak.llm.pretokens import character_classes, split_pretokens

SHORT_WORD_BYTES = 64
_NO_MERGE = np.iinfo(np.int32).max

# Word indices and a matrix with one row of token IDs per word.
MergeResult = tuple[np.ndarray, np.ndarray]


class Vocabulary(NamedTuple):
    """Tokenizer lookup tables. Token ID pairs are packed into keys as ``left << 32 | right``."""

    byte_ids: np.ndarray
    sorted_pairs: np.ndarray
    pair_ranks: np.ndarray
    id_by_rank: np.ndarray
    bytes_by_id: pa.Array
    special_ids: dict[str, int]
    character_classes: np.ndarray

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the flattened pre-tokens of all texts and each text's offset into them."""
        return split_pretokens(texts, self.character_classes, self.special_ids)

    def pieces(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs for each pre-token."""
        groups = list(self._merge(words))
        counts = np.zeros(len(words), np.int64)
        for word_indices, tokens in groups:
            counts[word_indices] = tokens.shape[1]
        offsets = lengths_to_offsets(counts)
        ids = np.empty(offsets[-1], np.int32)
        for word_indices, tokens in groups:
            ids[offsets[word_indices, None] + np.arange(tokens.shape[1])] = tokens
        return to_list_array(ids, offsets)

    def piece_counts(self, words: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        counts = np.zeros(len(words), np.int64)
        for word_indices, tokens in self._merge(words):
            counts[word_indices] = tokens.shape[1]
        return counts

    def _merge(self, words: pa.Array) -> Iterator[MergeResult]:
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        for token, token_id in self.special_ids.items():
            word_indices = np.flatnonzero(pc.equal(words, token.encode()))
            lengths[word_indices] = 0
            yield word_indices, np.full((len(word_indices), 1), token_id)
        yield from self._merge_short(
            data, offsets, lengths * (lengths <= SHORT_WORD_BYTES)
        )
        long_word_indices = np.flatnonzero(lengths > SHORT_WORD_BYTES)
        if len(long_word_indices):
            rank_by_pair = dict(
                zip(self.sorted_pairs.tolist(), self.pair_ranks.tolist())
            )
            for i in long_word_indices:
                tokens = self.byte_ids[data[offsets[i] : offsets[i + 1]]].tolist()
                yield np.array([i]), np.array([self._merge_long(tokens, rank_by_pair)])

    def _merge_short(
        self, data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[MergeResult]:
        """Apply vectorized BPE merges over contiguous rank arrays, batching words by token count.

        Each word is a row of ``tokens``, and ``ranks`` holds the merge rank of each token with its
        successor. Each iteration merges the lowest-ranked pair and updates the adjacent ranks.
        Rows then have one fewer token, and words of that byte length are added to the batch.
        """
        max_length = lengths.max(initial=0)
        word_indices = np.empty(0, np.int64)
        tokens = ranks = np.empty((0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_tokens = self.byte_ids[
                data[offsets[new_indices, None] + np.arange(width)]
            ]
            new_ranks = np.full_like(new_tokens, _NO_MERGE)
            new_ranks[:, :-1] = self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])
            word_indices = np.concatenate([word_indices, new_indices])
            tokens, ranks = np.vstack([tokens, new_tokens]), np.vstack(
                [ranks, new_ranks]
            )

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pos)), pos]
            active = min_ranks != _NO_MERGE
            yield word_indices[~active], tokens[~active]

            keep_mask = active[:, None] & (np.arange(width) != pos[:, None] + 1)
            word_indices = word_indices[active]
            pos = pos[active]
            min_ranks = min_ranks[active]
            rows = np.arange(len(word_indices))
            tokens, ranks = (
                a[keep_mask].reshape(len(rows), width - 1) for a in (tokens, ranks)
            )
            tokens[rows, pos], ranks[rows, pos] = self.id_by_rank[min_ranks], _NO_MERGE
            for boundary in (pos - 1, pos):
                in_bounds = (boundary >= 0) & (boundary < width - 2)
                row, left = rows[in_bounds], boundary[in_bounds]
                ranks[row, left] = self._ranks(tokens[row, left], tokens[row, left + 1])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        pos = np.searchsorted(self.sorted_pairs, pairs)
        return np.where(
            self.sorted_pairs[pos] == pairs, self.pair_ranks[pos], _NO_MERGE
        )

    def _merge_long(self, tokens: list[int], rank_by_pair: dict[int, int]) -> list[int]:
        """Apply BPE merges with a min-heap to avoid the quadratic cost of rescanning long words."""
        sentinel = -1
        tokens = [sentinel, *tokens, sentinel]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))

        def get_rank(pos: int) -> int:
            return rank_by_pair.get(
                tokens[pos] << 32 | tokens[next_pos[pos]], _NO_MERGE
            )

        heap = sorted((get_rank(pos), pos) for pos in range(len(tokens) - 1))
        while heap[0][0] != _NO_MERGE:
            min_rank, pos = heapq.heappop(heap)
            if get_rank(pos) == min_rank:
                tokens[pos], tokens[next_pos[pos]] = (
                    int(self.id_by_rank[min_rank]),
                    sentinel,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for boundary in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_rank(boundary), boundary))
        return [token for token in tokens if token != sentinel]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a JSON file of the tokenizers library. Anything but plain byte-level BPE is refused."""
    spec = json.loads(Path(path).read_text("utf-8"))
    _check_supported(spec)
    ids = spec["model"]["vocab"]
    alphabet = _bytes_to_unicode()
    merges = [
        m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
    ]
    pairs = np.array([ids[left] << 32 | ids[right] for left, right in merges], np.int64)
    ranks = np.argsort(pairs).astype(np.int32)
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    to_byte = {char: byte for byte, char in enumerate(alphabet)}
    decoded = {
        i: bytes(map(to_byte.get, text))
        for text, i in ids.items()
        if text not in special
    }
    decoded |= {i: token.encode() for token, i in special.items()}
    return Vocabulary(
        byte_ids=np.array([ids[char] for char in alphabet], np.int32),
        sorted_pairs=np.append(pairs[ranks], np.iinfo(np.int64).max),
        pair_ranks=np.append(ranks, np.int32(_NO_MERGE)),
        id_by_rank=np.array([ids[left + right] for left, right in merges], np.int32),
        bytes_by_id=pa.array([decoded.get(i, b"") for i in range(max(decoded) + 1)]),
        special_ids=special,
        character_classes=character_classes(),
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its own character if visible, else to the next code point from U+0100."""
    fallback = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallback)
        for c in map(chr, range(256))
    ]


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in options)
        or any(token[flag] for token in spec["added_tokens"] for flag in flags)
    ):
        raise ValueError(
            "Only byte-level BPE without normalization or affixes is supported."
        )
