"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermopeak.llm.arrays import flatten_bytes, lengths_to_offsets, slice_batches
from thermopeak.llm.documents import sanitized_text

UNDETERMINED = "und"
MAX_MODEL_BYTES = 128 * 2**20

_SLICE_BYTES = 2**18
_SEPARATOR = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """Log-probabilities of each language, and of each n-gram bucket given the language."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int
    bucket_bits: int


def train(
    docs: DataFrame, max_order: int = 3, bucket_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the 1- to ``max_order``-gram counts of texts with a non-null ``lang``.

    Model size depends only on the number of languages and buckets. If it would exceed
    ``MAX_MODEL_BYTES``, raises ``ValueError`` before collecting n-gram counts to the driver.
    """
    labelled_df = docs.select("lang", _padded_text()).dropna(subset="lang")
    n_buckets = 1 << bucket_bits
    max_languages = MAX_MODEL_BYTES // (4 * n_buckets)
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().take(max_languages + 1))
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"More than {max_languages} languages need fewer bucket_bits.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter_table = _build_letter_table()
        for batch in batches:
            for lang in batch["lang"].unique():
                counts = np.zeros(n_buckets + 1, np.int64)
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                for chunk in slice_batches([lang_batch], "text", _SLICE_BYTES):
                    for ngrams in _hash_ngrams(
                        *_normalize_code_points(chunk["text"], letter_table),
                        max_order,
                        bucket_bits,
                    ):
                        counts += np.bincount(ngrams, minlength=n_buckets + 1)
                nonzero = np.flatnonzero(counts[:n_buckets])
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(nonzero)),
                        "bucket": nonzero,
                        "n": counts[nonzero],
                    }
                )

    bucket_counts = labelled_df.mapInArrow(
        count_ngrams, "lang string, bucket long, n long"
    )
    bucket_counts = (
        bucket_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    lang_idx = pc.index_in(
        bucket_counts["lang"], pa.array(list(doc_counts), pa.string())
    )
    counts = np.full((len(doc_counts), n_buckets), smoothing)
    counts[lang_idx.to_numpy(), bucket_counts["bucket"].to_numpy()] += bucket_counts[
        "n"
    ].to_numpy()
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    log_priors = np.log(
        [n_docs / sum(doc_counts.values()) for n_docs in doc_counts.values()]
    )
    padded_likelihoods = np.pad(log_likelihoods, ((0, 0), (0, 1)))
    return LanguageModel(
        list(doc_counts), log_priors, padded_likelihoods, max_order, bucket_bits
    )


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language ``lang_pred`` and posterior ``score``.

    Predictions depend only on the text. Null texts and texts without letters get ``und`` with a
    score of 0, as do all texts if the model has no languages. Ties resolve to the first language
    in code point order. Long texts are not truncated, duplicate rows and null ids are preserved,
    and empty input yields empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = LanguageModel(*broadcast_model.value)
        letter_table = _build_letter_table()
        labels = pa.array([*local_model.languages, UNDETERMINED])
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            lang_idx, score = _classify(
                *_normalize_code_points(batch["text"], letter_table), local_model
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(lang_idx),
                    "score": score,
                }
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), _padded_text())
    return texts_df.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def _classify(
    code_points: np.ndarray, offsets: np.ndarray, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Sum n-gram log-likelihoods per text and return the top language's index and posterior."""
    undetermined_idx = len(model.languages)
    n_texts = len(offsets) - 1
    if not model.languages:
        return np.full(n_texts, undetermined_idx), np.zeros(n_texts)
    log_joint = np.repeat(model.log_priors[:, None], n_texts, axis=1)
    for ngrams in _hash_ngrams(
        code_points, offsets, model.max_order, model.bucket_bits
    ):
        for lang_scores, weights in zip(log_joint, model.log_likelihoods):
            lang_scores += np.add.reduceat(
                weights.take(ngrams), offsets[:-1], dtype=np.float64
            )
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    has_letter = np.diff(offsets) > 1
    return (
        np.where(has_letter, log_joint.argmax(axis=0), undetermined_idx),
        posterior * has_letter,
    )


def _padded_text() -> Column:
    return F.concat(F.lit(" "), sanitized_text(), F.lit(" ")).alias("text")


def _build_letter_table() -> np.ndarray:
    """Build a lookup table mapping letters to themselves and other code points to the separator."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    return np.where(
        np.char.isalpha(code_points.view("<U1")), code_points, np.uint32(_SEPARATOR)
    )


def _normalize_code_points(
    texts: pa.Array, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points and offsets for padded texts, collapsing repeated separators."""
    texts = pc.utf8_lower(texts)
    utf32_bytes = str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le")
    code_points = letter_table.take(np.frombuffer(utf32_bytes, "<u4"))
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    keep_mask = code_points != _SEPARATOR
    keep_mask[1:] |= code_points[:-1] != _SEPARATOR
    keep_mask[offsets[:-1]] = True
    return code_points[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def _hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, max_order: int, bucket_bits: int
) -> Iterator[np.ndarray]:
    """For each n-gram order, yield the hash bucket of the n-gram ending at each position.

    N-grams that would start before their text are assigned to an extra sentinel bucket at the end.
    """
    hashes = np.ones_like(code_points)
    for order in range(max_order):
        hashes = (np.roll(hashes ^ hashes >> 15, 1) + code_points) * _MULTIPLIER
        buckets = (hashes >> (32 - bucket_bits)).astype(np.intp)
        invalid_positions = offsets[:-1, None] + np.arange(order)
        buckets[invalid_positions[invalid_positions < len(code_points)]] = (
            1 << bucket_bits
        )
        yield buckets
