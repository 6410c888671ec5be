"""Toxicity scoring with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

Moderators label toxic texts, but the rest of the corpus is unlabelled and cannot be assumed clean.
Given the class prior, the loss on negatives can still be estimated as the loss on unlabelled texts
minus the prior times the loss on labelled positives. A flexible model overfits by driving this
estimate negative, so it is clamped at zero.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopeak.llm.arrays import (
    flatten_bytes,
    count_codes,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    slice_batches,
)
from thermopeak.llm.documents import sanitized_text
from thermopeak.llm.hashing import (
    BYTE_MASKS,
    GOLDEN_GAMMA,
    hash_spans,
    sliding_uint64,
    shingle_sets,
    word_spans,
)
from thermopeak.llm.staging import staging

UNLABELLED_PER_CLASSIFIER = 100_000

_BUCKET_BITS = 24
_MAX_CANDIDATE_FEATURES = 2**16 - 1
_STEM_BYTES = range(4, 9)
_TYPICAL_WORD_COUNT = 200
# Log-likelihood ratio threshold for feature selection, as a multiple of log(candidate count).
_MIN_SURPRISE = 0.7
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
_SLICE_BYTES = 2**20
_STEPS, _STEP_SIZE = 300, 0.2


class ToxicityModel(NamedTuple):
    """A logistic model over hashed word and stem features (``cues``), weighted by term frequency."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


class _FeatureMatrix(NamedTuple):
    """A sparse text-by-feature matrix in coordinate (COO) format."""

    size: int
    texts: np.ndarray
    cues: np.ndarray
    values: np.ndarray

    def logits(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return bias + np.bincount(
            self.texts, self.values * weights[self.cues], self.size
        )

    def mean_gradient(self, logit_grads: np.ndarray, num_features: int) -> np.ndarray:
        weight_grads = np.bincount(
            self.cues, self.values * logit_grads[self.texts], num_features
        )
        return np.append(weight_grads, logit_grads.sum()) / self.size


def train(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_positives: int = 20_000,
    max_features: int = 256,
    l2_penalty: float = 0.002,
) -> ToxicityModel:
    """Train on ``docs``, given the toxic class ``prior`` and the labelled positives ``toxic_ids``.

    At most ``max_positives`` ids are sampled by hash, and all of ``docs`` is used as unlabelled
    data. The unlabelled data is split into shards of bounded size, a classifier is trained on each,
    and their weights are averaged. ``l2_penalty`` is the regularization strength, in units of the
    loss on one positive. Rows with the same id and text count once in the fit. With no positives or
    no discriminative features, the model predicts the prior for every text.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    spark = docs.sparkSession
    texts = _with_sample_hash(docs)
    num_unlabelled = docs.count()
    sampled_ids = (
        toxic_ids.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_positives)
    )
    with staging(spark) as stage:
        positive_docs = docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        positives = stage(_with_sample_hash(positive_docs).distinct())
        features = _select_features(positives, texts, num_unlabelled, max_features)
        if not len(features):
            return ToxicityModel(features, np.empty(0), _logit(prior))
        broadcast_positives = spark.sparkContext.broadcast(
            _vectorize_texts(positives, features).toArrow()
        )

    def fit_shard(shard: pa.Table) -> pa.Table:
        params = _fit_pu_classifier(
            _to_feature_matrix(broadcast_positives.value),
            _to_feature_matrix(shard),
            len(features),
            prior,
            l2_penalty,
        )
        return pa.table({"index": np.arange(len(params)), "weight": params})

    num_shards = -(-num_unlabelled // UNLABELLED_PER_CLASSIFIER)
    vectors = _vectorize_texts(texts, features).distinct()
    sharded_df = vectors.withColumn("shard", F.pmod("lot", F.lit(num_shards)))
    params_df = sharded_df.groupBy("shard").applyInArrow(
        fit_shard, "index long, weight double"
    )
    *weights, bias = (
        w for _, w in sorted(params_df.groupBy("index").avg("weight").collect())
    )
    return ToxicityModel(features, np.array(weights), bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 per row, based only on its text.

    Text with no model features, including null or empty text, gets the model's lowest score. Long
    text is not truncated, identical texts get the same score, duplicate rows and null ids pass
    through, other columns are ignored, and empty input gives empty output.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _featurize(batches, model.cues):
            scores = _sigmoid(matrix.logits(model.weights, model.bias))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(predict, "doc_id long, score double")


def _with_sample_hash(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.xxhash64("doc_id", "text").alias("lot"), sanitized_text().alias("text")
    )


def _select_features(
    positives: DataFrame, texts: DataFrame, num_texts: int, limit: int
) -> np.ndarray:
    """Select the hash buckets most significantly overrepresented in positives versus all texts."""
    stats = (
        _aggregate_features(_deduplicate_by_minhash(positives), None)
        .filter("texts > 1")
        .orderBy(F.desc("total"), "cue")
    )
    stats = stats.limit(_MAX_CANDIDATE_FEATURES).toArrow()
    if not (len(stats) and num_texts):
        return np.empty(0, np.int64)
    candidates = stats["cue"].to_numpy()
    support = stats["total"].to_numpy()

    def sum_features(df: DataFrame) -> np.ndarray:
        sums = _aggregate_features(df, candidates).toArrow()
        return np.bincount(
            sums["cue"].to_numpy(), sums["total"].to_numpy(), len(candidates)
        )

    lift = np.maximum(
        sum_features(positives)
        / positives.count()
        * num_texts
        / (sum_features(texts) + 1),
        1,
    )
    llr = support * (np.log(lift) - 1 + 1 / lift)
    top_indices = np.argsort(-llr, kind="stable")[:limit]
    return np.sort(
        candidates[
            top_indices[llr[top_indices] > _MIN_SURPRISE * np.log(len(candidates))]
        ]
    )


def _deduplicate_by_minhash(texts: DataFrame) -> DataFrame:
    """Keep one text per minimum shingle hash so near-duplicates cannot bias feature selection."""

    def add_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            hashes, offsets = shingle_sets(batch["text"], 3)
            minhashes = np.append(hashes, 0)[offsets[:-1]] * (np.diff(offsets) > 0)
            yield batch.append_column("least", pa.array(minhashes))

    hashed_df = texts.mapInArrow(add_minhash, "lot long, text string, least long")
    return hashed_df.groupBy("least").agg(F.min_by("text", "lot").alias("text"))


def _aggregate_features(texts: DataFrame, features: np.ndarray | None) -> DataFrame:
    """Return each feature's document frequency (``texts``) and sum of values (``total``)."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, matrix in _featurize(batches, features):
            entries = pa.table({"cue": matrix.cues, "value": matrix.values})
            sums = entries.group_by("cue").aggregate(
                [("value", "count"), ("value", "sum")]
            )
            yield from sums.to_batches()

    sums = texts.mapInArrow(
        aggregate_batches, "cue long, value_count long, value_sum double"
    ).groupBy("cue")
    total = F.round(F.sum("value_sum"), 6).alias("total")
    return sums.agg(F.sum("value_count").alias("texts"), total)


def _vectorize_texts(texts: DataFrame, features: np.ndarray) -> DataFrame:
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _featurize(batches, features):
            offsets = np.searchsorted(matrix.texts, np.arange(matrix.size + 1))
            list_columns = [
                to_list_array(array, offsets) for array in (matrix.cues, matrix.values)
            ]
            yield pa.record_batch(
                [batch["lot"], *list_columns], ["lot", "cues", "values"]
            )

    return texts.mapInArrow(
        vectorize, "lot long, cues array<long>, values array<double>"
    )


def _to_feature_matrix(vectors: pa.Table) -> _FeatureMatrix:
    vectors = vectors.sort_by("lot")
    text_indices = parent_indices(
        lengths_to_offsets(pc.list_value_length(vectors["cues"]).to_numpy())
    )
    feature_indices, values = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("cues", "values")
    )
    return _FeatureMatrix(len(vectors), text_indices, feature_indices, values)


def _featurize(
    batches: Iterator[pa.RecordBatch], features: np.ndarray | None
) -> Iterator[tuple[pa.RecordBatch, _FeatureMatrix]]:
    """Yield each slice and its matrix, indexed by position in ``features``, or by bucket if None.

    Each value is the square root of the feature's count, normalized to ``_TYPICAL_WORD_COUNT``
    words for longer texts so that incidental matches do not inflate their scores.
    """
    if features is not None:
        feature_lookup = np.zeros(1 << _BUCKET_BITS, np.uint16)
        feature_lookup[features] = np.arange(1, len(features) + 1)
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        buckets, offsets = _hash_tokens(batch["text"])
        codes = buckets.ravel() if features is None else feature_lookup[buckets.ravel()]
        hits = np.flatnonzero(codes)
        hit_offsets = np.searchsorted(hits, offsets * buckets.shape[1])
        codes, counts, hit_offsets = count_codes(
            codes[hits] - (features is not None), hit_offsets
        )
        text_indices = parent_indices(hit_offsets)
        values = np.sqrt(
            counts / np.maximum(np.diff(offsets) / _TYPICAL_WORD_COUNT, 1)[text_indices]
        )
        yield batch, _FeatureMatrix(len(batch), text_indices, codes, values)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets for each word and its stems (0 if absent), plus per-text row offsets."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    starts, lengths, offsets = word_spans(data, offsets, _IS_LETTER)
    leading_bytes = sliding_uint64(data)[starts]
    shift = 64 - _BUCKET_BITS
    buckets = np.empty((len(starts), 1 + len(_STEM_BYTES)), np.int32)
    buckets[:, 0] = hash_spans(data, starts, lengths) >> shift
    for column, size in enumerate(_STEM_BYTES, 1):
        buckets[:, column] = (
            (leading_bytes & BYTE_MASKS[size]) * GOLDEN_GAMMA >> shift
        ) * (lengths >= size)
    return buckets, offsets


def _fit_pu_classifier(
    positives: _FeatureMatrix,
    unlabelled: _FeatureMatrix,
    num_features: int,
    prior: float,
    l2_penalty: float,
) -> np.ndarray:
    """Minimize the non-negative PU risk with sigmoid loss; return the weights followed by the bias.

    Uses Adam with a linearly decaying learning rate. Weights are constrained to be non-negative, so
    a feature can only increase the toxicity score.
    """
    params = np.append(np.zeros(num_features), _logit(prior))
    l2_coeffs = np.append(np.full(num_features, l2_penalty * prior / positives.size), 0)
    first_moment, second_moment = np.zeros((2, num_features + 1))
    for step in range(_STEPS):
        positive_probs = _sigmoid(positives.logits(params[:-1], params[-1]))
        unlabelled_probs = _sigmoid(unlabelled.logits(params[:-1], params[-1]))
        positive_grad = prior * positives.mean_gradient(
            positive_probs * (1 - positive_probs), num_features
        )
        grad = l2_coeffs * params - positive_grad
        if unlabelled_probs.mean() > prior * positive_probs.mean():
            grad += (
                unlabelled.mean_gradient(
                    unlabelled_probs * (1 - unlabelled_probs), num_features
                )
                - positive_grad
            )

        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        params -= (
            _STEP_SIZE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-12)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
