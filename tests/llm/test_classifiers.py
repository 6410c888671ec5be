"""Tests for the language, toxicity and licence models: held-out accuracy, label leakage and edge cases."""

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    create_edge_case_documents,
    generate_text,
)
from thermopeak.llm import language, licences, queries, toxicity
from thermopeak.llm.documents import in_fold

# Synthetic notices and hard negatives, all worded differently from the training examples.
NOTICES = {
    "The code in this folder is provided under the MIT licence.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "Covered by the GNU General Public License as published by its stewards.": "GPL",
    "This library is under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "Photos are licensed under CC BY-NC 3.0.": "CC-BY-NC",
    "Text is available under CC BY-SA 3.0.": "CC-BY-SA",
    "(c) 1999 Nobody Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "Released under the Frobnicator License.": "unknown",
    "He left MIT without a license to practise.": "unknown",
    "The rights of all passengers with reserved seats.": "unknown",
}


def read_table(spark, data_dir: str, name: str):
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def test_predicts_held_out_languages_without_label_leakage(spark, medium_dir, tmp_path):
    docs = read_table(spark, medium_dir, "documents")
    predictions = queries.document_languages(spark, medium_dir)
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    assert (
        predictions.where("held_out")
        .join(docs, "doc_id")
        .agg(F.avg(is_correct))
        .first()[0]
        > 0.97
    )

    masked_docs = docs.withColumn(
        "lang", F.when(in_fold(0, 5), "xx").otherwise(F.col("lang"))
    )
    masked_docs.write.parquet(f"{tmp_path}/documents.parquet")
    masked_predictions = queries.document_languages(spark, str(tmp_path))
    assert in_order(masked_predictions.collect()) == in_order(predictions.collect())


def test_language_is_undetermined_for_texts_without_letters(spark):
    docs = create_edge_case_documents(spark).unionByName(
        documents(spark, [(7, "12 + 3!")]), True
    )
    predictions = language.predict_language(docs, language.train(docs)).collect()
    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert in_order(undetermined) == [(3, 0), (4, 0), (5, 0), (7, 0), (None, 0)]
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    assert all(0 <= row.score <= 1 for row in predictions)
    untrained_predictions = language.predict_language(
        docs, language.train(docs.where("lang IS NULL"))
    )
    assert {row.lang_pred for row in untrained_predictions.collect()} == {"und"}


def test_detects_held_out_toxic_texts_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = read_table(spark, medium_dir, "labels")
    scores = queries.toxicity_scores(spark, medium_dir)
    positive_rates_df = (
        scores.where("held_out")
        .join(labels, "doc_id")
        .groupBy("toxic")
        .avg("predicted")
    )
    positive_rates = dict(positive_rates_df.collect())
    assert positive_rates[1] > 0.8
    assert positive_rates[0] < 0.02

    toxic = F.col("toxic")
    flipped_labels = labels.withColumn(
        "toxic", F.when(in_fold(1, 3), 1 - toxic).otherwise(toxic)
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, medium_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rerun_scores = queries.toxicity_scores(spark, str(tmp_path)).select(
        "doc_id", "score"
    )
    assert dict(rerun_scores.collect()) == pytest.approx(
        dict(scores.select("doc_id", "score").collect())
    )


def test_ensemble_detects_unlabelled_toxic_texts(spark, monkeypatch):
    # The toxic term is synthetic, and its suffix varies so that only the stem repeats.
    rows = [
        (n, generate_text(n, 80) + f" Grumbl{chr(97 + n % 26)}" * (n % 5 == 0))
        for n in range(600)
    ]
    monkeypatch.setattr(toxicity, "UNLABELLED_PER_CLASSIFIER", 250)
    docs = documents(spark, rows)
    model = toxicity.train(
        docs, documents(spark, rows[:200:5]), prior=0.2, max_positives=30
    )
    flagged = toxicity.score(docs, model).where("score >= 0.7").select("doc_id")
    assert in_order(flagged.collect()) == [(n,) for n in range(0, 600, 5)]

    scores = [
        row.score
        for row in toxicity.score(create_edge_case_documents(spark), model).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 <= score < 0.1 for score in scores)


def test_toxicity_score_falls_back_to_prior_for_single_class_training_data(spark):
    docs = create_edge_case_documents(spark)
    for positives in (docs.limit(0), docs):
        scores = toxicity.score(
            docs, toxicity.train(docs, positives, prior=0.25)
        ).collect()
        assert [row.score for row in scores] == pytest.approx(
            [0.25] * len(EDGE_CASE_ROWS)
        )


@pytest.fixture(scope="module")
def licence_model(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").unionByName(
        create_edge_case_documents(spark), True
    )
    return licences.train(docs)


def test_classifies_unseen_notices_and_rejects_hard_negatives(spark, licence_model):
    texts = [
        f"{generate_text(n, 30)}\n{notice}\n{generate_text(-n, 30)}"
        for n, notice in enumerate(NOTICES)
    ]
    predictions = licences.scan(
        documents(spark, enumerate(texts)), licence_model
    ).orderBy("doc_id")
    assert [row.licence for row in predictions.collect()] == list(NOTICES.values())


@pytest.mark.parametrize("line_break", ["\n", "\r\n * "])
def test_detects_notices_regardless_of_line_wrapping(spark, licence_model, line_break):
    wrapped_notices = {
        f"{generate_text(1, 10)} {notice[: space.start()]}{line_break}{notice[space.end() :]}": family
        for notice, family in NOTICES.items()
        for space in re.finditer(" ", notice)
    }
    predictions = licences.scan(
        documents(spark, enumerate(wrapped_notices)), licence_model
    ).orderBy("doc_id")
    families = [
        [notice.licence for notice in row.notices] for row in predictions.collect()
    ]
    assert families == [
        [family] * (family != "unknown") for family in wrapped_notices.values()
    ]


def test_detects_two_licence_families_in_one_paragraph(spark, licence_model):
    # Synthetic licence header.
    header = (
        "The code in this folder is under the MIT License\nLogos: all rights reserved."
    )
    (prediction,) = licences.scan(
        documents(spark, [(1, header)]), licence_model
    ).collect()
    assert [notice[:2] for notice in prediction.notices] == [
        (0, "MIT"),
        (0, "proprietary"),
    ]


def test_detects_all_corpus_notices_without_python_udfs(
    spark, licence_model, medium_dir, capsys
):
    docs = read_table(spark, medium_dir, "documents")
    predictions = licences.scan(docs, licence_model)
    family_by_keyword = {
        "MIT Lic": "MIT",
        "Apache": "Apache",
        "GNU": "GPL",
        "BY-NC": "CC-BY-NC",
    }
    family_by_keyword["All rights"] = "proprietary"
    for row in predictions.join(docs, "doc_id").collect():
        expected = [
            family_by_keyword[keyword]
            for keyword in re.findall("|".join(family_by_keyword), row.text)
        ]
        assert [notice.licence for notice in row.notices] == expected
    predictions.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_paragraph_prefilter_does_not_change_results(spark, licence_model, monkeypatch):
    partial_notices = [
        " ".join(w for w in n.split() if w != omitted)
        for n in NOTICES
        for omitted in n.split()
    ]
    docs = documents(spark, enumerate(partial_notices, 10)).unionByName(
        create_edge_case_documents(spark), True
    )
    predictions = in_order(licences.scan(docs, licence_model).collect())
    assert len(predictions) == len(partial_notices) + len(EDGE_CASE_ROWS)
    monkeypatch.setattr(licences, "_may_match", lambda *_: F.lit(True))
    assert in_order(licences.scan(docs, licence_model).collect()) == predictions
