"""Licence detection using a paragraph classifier, with predictions verified by template matching.

The classifier is a multinomial logistic regression over binary unigram and bigram features, fitted
on a bounded training set. The corpus is scanned using only built-in functions, by joining each
paragraph's n-grams to the weights table.
"""

import itertools
import json
import math
import random
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopeak.llm.documents import let, sanitized_text, word_ngrams
from thermopeak.llm.licence_texts import (
    CLAUSES,
    GRANT_TEMPLATES,
    NEGATIVE_MENTIONS,
    LICENCE_NAMES,
    NEGATIVE_NAMES,
)
from thermopeak.session import materialize

UNKNOWN = "unknown"
FAMILIES = [UNKNOWN, *sorted(LICENCE_NAMES | CLAUSES)]
MAX_BACKGROUND_CHARS = 2000

# Matches a newline after a sentence or a short line. Other newlines are treated as line wrapping.
_PARAGRAPH_END = r"\n(?:(?<=[.!?]\r?\n)|(?<![^\n]{40}\n))"
_TEMPERATURES = [0.4, 0.5, 0.63, 0.8, 1.0, 1.25, 1.6, 2.0]
_UNKNOWN_SHIFTS = [step / 2 for step in range(-6, 7)]


class LicenceModel(NamedTuple):
    """Calibrated weights and intercepts, in ``FAMILIES`` order, and each template's bigrams."""

    weights: dict[str, list[float]]
    intercepts: list[float]
    templates: dict[str, list[list[str]]]


def train(docs: DataFrame, max_background: int = 1000) -> LicenceModel:
    """Fit the classifier on known notices, using paragraphs of ``docs`` as the ``unknown`` class.

    Samples at most ``max_background`` paragraphs of up to ``MAX_BACKGROUND_CHARS`` by hash, then
    drops any that could match a template. A quarter of all examples is held out to calibrate the
    probabilities and the bias of the unknown class.
    """
    spark = docs.sparkSession
    templates = _build_templates(spark)
    background = _sample_paragraphs(docs, max_background)
    background = background.filter(
        ~_may_match(F.col("paragraph"), templates, min_similarity=0.5)
    )
    notices = _generate_notices()
    notices_df = _table(spark, [{"text": text} for _, text in notices], "text string")
    vocabulary = sorted(
        {
            ngram
            for (ngram,) in notices_df.select(
                F.explode(_extract_ngrams("text"))
            ).collect()
        }
    )

    examples = _build_training_examples(
        notices, sorted(text for (text,) in background.collect())
    )
    examples = _table(spark, examples, "label double, held_out boolean, text string")
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    examples = vectorizer.transform(
        examples.withColumn("ngrams", _extract_ngrams("text"))
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=3e-4, standardization=False, maxIter=40
    )
    lr_model = estimator.fit(examples.filter("NOT held_out"))

    predictions = lr_model.transform(examples.filter("held_out"))
    held_out = predictions.select("label", "rawPrediction").collect()
    temperature, shift = _fit_calibration(
        [(int(label), logits.tolist()) for label, logits in held_out]
    )
    weights = (lr_model.coefficientMatrix.toArray().T / temperature).tolist()
    intercepts = _apply_calibration(
        lr_model.interceptVector.toArray().tolist(), temperature, shift
    )
    return LicenceModel(dict(zip(vocabulary, weights)), intercepts, templates)


def scan(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Detect licence notices in each row, at most one per paragraph and licence family.

    A paragraph ends at a line that ends a sentence or has fewer than 40 characters. Line-wrapped
    paragraphs, such as source file headers, are classified both as a whole and line by line.

    A passage is a notice if its predicted family has a probability of at least ``min_probability``
    and it contains at least a ``min_similarity`` fraction of the bigrams in one of that family's
    templates. Returns ``doc_id``, all ``notices`` in order, and the ``licence``, ``probability``
    and ``similarity`` of the most likely notice. Ties are broken by highest similarity, then by
    the family name that sorts last.

    Texts without a notice, including null or empty texts, get ``unknown`` with null scores.
    Duplicate rows and rows with null ids are scanned independently. Long texts are not truncated,
    other columns are ignored, and empty input yields empty output.
    """

    def to_candidate(paragraph: Column, idx: Column) -> Column:
        may_match = _may_match(paragraph, model.templates, min_similarity)
        return F.when(
            may_match, F.struct(idx.alias("paragraph_no"), paragraph.alias("paragraph"))
        )

    candidates = F.array_compact(F.transform(_split_paragraphs(), to_candidate)).alias(
        "candidates"
    )
    row_id = F.monotonically_increasing_id().alias("row")
    candidates_df = materialize(docs.select("doc_id", row_id, candidates))
    notice = F.struct("paragraph_no", "licence", "probability", "similarity")
    paragraph_and_lines = F.array_union(
        F.array("paragraph"), F.split("paragraph", "\n")
    )
    passages = candidates_df.select("row", F.inline("candidates")).select(
        "row",
        "paragraph_no",
        F.posexplode(paragraph_and_lines).alias("passage_no", "passage"),
    )
    matches_df = (
        _classify(passages, model)
        .filter(
            (F.col("probability") >= min_probability)
            & (F.col("similarity") >= min_similarity)
        )
        .groupBy("row", "paragraph_no", "licence")
        .agg(
            F.max("probability").alias("probability"),
            F.max("similarity").alias("similarity"),
        )
        .groupBy("row")
        .agg(
            F.max(F.struct("probability", "similarity", "licence")).alias("best"),
            F.sort_array(F.collect_list(notice)).alias("notices"),
        )
    )
    return candidates_df.join(matches_df, "row", "left").select(
        "doc_id",
        F.coalesce("best.licence", F.lit(UNKNOWN)).alias("licence"),
        "best.probability",
        "best.similarity",
        F.coalesce("notices", F.array()).alias("notices"),
    )


def _sample_paragraphs(docs: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` paragraphs, one per hash bucket, from about ``limit`` documents."""
    fraction = min(1.0, limit / max(docs.count(), 1))
    sampled_df = docs.filter(F.xxhash64("doc_id", "text") / 2.0**64 + 0.5 <= fraction)
    return (
        sampled_df.select(F.explode(_split_paragraphs()).alias("paragraph"))
        .filter(F.length("paragraph").between(1, MAX_BACKGROUND_CHARS))
        .groupBy(F.pmod(F.xxhash64("paragraph"), F.lit(max(limit, 1))))
        .agg(F.min_by("paragraph", F.xxhash64("paragraph")).alias("paragraph"))
        .select("paragraph")
    )


def _classify(passages: DataFrame, model: LicenceModel) -> DataFrame:
    """Return each passage's predicted family, probability and highest template similarity.

    Passages that are predicted as ``unknown`` or have no in-vocabulary n-grams are dropped.
    """
    spark = passages.sparkSession
    weights = [
        {"ngram": ngram, "weights": coefs} for ngram, coefs in model.weights.items()
    ]
    templates = [
        {"licence": family, "templates": t} for family, t in model.templates.items()
    ]
    weights = _table(spark, weights, "ngram string, weights array<double>")
    templates = _table(
        spark, templates, "licence string, templates array<array<string>>"
    )
    logits = (
        F.sum(F.col("weights")[k]) + bias for k, bias in enumerate(model.intercepts)
    )
    max_logit = F.array_max("logits")
    exp_sum = F.aggregate(
        "logits", F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )
    overlaps = F.transform(
        "templates", lambda t: F.size(F.array_intersect(t, "known")) / F.size(t)
    )
    return (
        passages.withColumn("ngram", F.explode(_extract_ngrams("passage")))
        .join(F.broadcast(weights), "ngram")
        .groupBy("row", "paragraph_no", "passage_no")
        .agg(F.array(*logits).alias("logits"), F.collect_list("ngram").alias("known"))
        .withColumn(
            "licence", F.lit(FAMILIES)[F.array_position("logits", max_logit) - 1]
        )
        .join(F.broadcast(templates), "licence")
        .withColumns(
            {
                "probability": F.round(1 / exp_sum, 6),
                "similarity": F.array_max(overlaps),
            }
        )
    )


def _may_match(
    paragraph: Column, templates: dict[str, list[list[str]]], min_similarity: float
) -> Column:
    """Build a keyword prefilter that rejects only paragraphs that cannot match any template.

    If a match can miss at most ``k`` of a template's bigrams, it must contain at least one of any
    ``k + 1`` of them, and therefore the longer word of that bigram.
    """
    keywords = set()
    for bigrams in itertools.chain(*templates.values()):
        longest = sorted(
            (max(bigram.split(), key=len) for bigram in bigrams), key=len, reverse=True
        )
        max_missing = sum(
            n / len(bigrams) >= min_similarity for n in range(1, len(bigrams))
        )
        keywords.update(longest[: max_missing + 1])
    terms = [
        word
        for word in sorted(keywords)
        if not any(w in word for w in keywords - {word})
    ]
    return F.greatest(
        *(paragraph.contains(word) for word in terms), F.lit(min_similarity <= 0)
    )


def _normalize_text(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licence"), F.lit("license"))


def _split_paragraphs() -> Column:
    return F.split(_normalize_text(sanitized_text()), _PARAGRAPH_END)


def _extract_ngrams(column: str) -> Column:
    """Extract a text's distinct unigrams and bigrams, normalizing every number to ``0``."""
    text = F.regexp_replace(_normalize_text(F.col(column)), "[0-9]+", "0")
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|0"), 0)
    return let(tokens, lambda words: F.array_union(words, word_ngrams(words, 2)))


def _build_templates(spark: SparkSession) -> dict[str, list[list[str]]]:
    entries = itertools.chain(LICENCE_NAMES.items(), CLAUSES.items())
    texts = [
        {"family": family, "text": text}
        for family, phrases in entries
        for text in phrases
    ]
    bigrams = F.filter(_extract_ngrams("text"), lambda ngram: ngram.contains(" "))
    rows = (
        _table(spark, texts, "family string, text string")
        .select("family", bigrams)
        .collect()
    )
    return {
        family: [bigrams for name, bigrams in rows if name == family]
        for family in FAMILIES[1:]
    }


def _generate_notices() -> list[tuple[str, str]]:
    """Generate synthetic ``(family, text)`` examples of each name and clause in varied contexts."""
    names = (LICENCE_NAMES | {UNKNOWN: NEGATIVE_NAMES}).items()
    clauses = (CLAUSES | {UNKNOWN: NEGATIVE_MENTIONS}).items()
    contexts = [
        "{}.",
        "Copyright 2020 the authors. {}.",
        "This work: {}.",
        "{}, see the file.",
    ]
    return [
        (family, template.format(phrase))
        for entries, templates in ((names, GRANT_TEMPLATES), (clauses, contexts))
        for family, phrases in entries
        for phrase, template in itertools.product(phrases, templates)
    ]


def _build_training_examples(
    notices: Sequence[tuple[str, str]], background: Sequence[str]
) -> list[dict]:
    """Label notices, alone and appended to background text, and add background as ``unknown``."""
    rng = random.Random(0)
    augmented = [
        (family, f"{rng.choice(background or [''])} {text}") for family, text in notices
    ]
    return [
        {"label": FAMILIES.index(family), "held_out": rng.random() < 0.25, "text": text}
        for family, text in [
            *notices,
            *augmented,
            *((UNKNOWN, text) for text in background),
        ]
    ]


def _fit_calibration(
    held_out: Sequence[tuple[int, list[float]]],
) -> tuple[float, float]:
    """Grid search for the temperature and unknown-class shift that minimize held-out log loss.

    Labels are smoothed, as in Platt scaling, to avoid overconfidence on separable examples.
    """
    smoothing = 1 / (len(held_out) / len(FAMILIES) + 2)

    def log_loss(params: tuple[float, float]) -> float:
        total = 0.0
        for label, raw_logits in held_out:
            logits = _apply_calibration(raw_logits, *params)
            target = (1 - smoothing) * logits[label] + smoothing * sum(logits) / len(
                logits
            )
            total += math.log(sum(map(math.exp, logits))) - target
        return total

    return min(itertools.product(_TEMPERATURES, _UNKNOWN_SHIFTS), key=log_loss)


def _apply_calibration(
    logits: list[float], temperature: float, shift: float
) -> list[float]:
    return [
        logits[0] / temperature + shift,
        *(logit / temperature for logit in logits[1:]),
    ]


def _table(spark: SparkSession, rows: list[dict], fields: str) -> DataFrame:
    """Build a small DataFrame from a JSON literal, avoiding ``createDataFrame``'s Python worker."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))
