"""Byte-level BPE encoding and decoding, without a shuffle.

The vocabulary is broadcast, since its size is fixed by the vocabulary file. Each task processes a few
megabytes of text at a time and applies the BPE merges once per distinct pre-token in that slice.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopeak.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    slice_batches,
)
from thermopeak.llm.documents import sanitized_text
from thermopeak.llm.vocabulary import Vocabulary

SLICE_BYTES = 3 * 2**20


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each text and return ``doc_id`` and token ``ids`` (empty for null or empty text).

    No special tokens are added, but one that appears literally in a text is encoded as its own id.
    Merges of equal rank are applied left to right, and nothing is truncated. Duplicate rows and null
    ids pass through, other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    return _apply_steps(texts, vocabulary, "ids array<int>", _encode)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and return ``doc_id`` and ``text``.

    Null and unknown token ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    valid_ids = F.filter(
        "ids", lambda token_id: token_id.between(0, len(vocabulary.bytes_by_id) - 1)
    )
    ids = encoded.select("doc_id", F.coalesce(valid_ids, F.array()).alias("ids"))
    return _apply_steps(ids, vocabulary, "text string", _decode)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, returning ``doc_id``, ``ids`` and ``decoded``."""
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    return _apply_steps(
        texts, vocabulary, "ids array<int>, decoded string", _encode, _decode
    )


def _apply_steps(
    df: DataFrame,
    vocabulary: Vocabulary,
    fields_ddl: str,
    *steps: Callable[[pa.Array, Vocabulary], pa.Array],
) -> DataFrame:
    """Pass the second column through ``steps`` in order, and return each step's output as a column."""
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    input_col = df.columns[1]
    output_cols = [field.split()[0] for field in fields_ddl.split(",")]

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_vocabulary = Vocabulary(*broadcast_vocabulary.value)
        for batch in slice_batches(batches, input_col, SLICE_BYTES):
            columns = {"doc_id": batch["doc_id"].cast(pa.int64())}
            values = batch[input_col]
            for name, step in zip(output_cols, steps):
                columns[name] = values = step(values, local_vocabulary)
            yield pa.record_batch(columns)

    return df.mapInArrow(transform_batches, f"doc_id long, {fields_ddl}")


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    pre_tokens, offsets = vocabulary.split(texts)
    token_ids = vocabulary.pieces(pre_tokens.dictionary).take(pre_tokens.indices)
    return to_list_array(token_ids.values, token_ids.offsets.to_numpy()[offsets])


def _decode(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    data, offsets = flatten_bytes(vocabulary.bytes_by_id.take(ids.flatten()))
    texts = to_binary_array(
        data, offsets[lengths_to_offsets(np.asarray(pc.list_value_length(ids)))]
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )
