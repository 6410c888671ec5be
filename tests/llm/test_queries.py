"""Test reports against their reference SQL and on empty input, and run the pipeline end to end."""

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from thermopeak.llm import bpe, queries

REPORTS = (
    queries.quality_verdicts,
    queries.repeated_passages,
    queries.token_round_trips,
    queries.document_licences,
    queries.document_lengths,
    queries.near_copies,
    queries.toxicity_scores,
    queries.document_languages,
    queries.source_mix,
    queries.exact_copies,
    corpus_pipeline.run,
)


@pytest.mark.parametrize("name", ["quality_verdicts", "exact_copies", "near_copies"])
def test_report_matches_reference_sql(spark, medium_dir, name):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{medium_dir}/documents.parquet")
        )
        expected = (
            connection.sql(queries.expected_sql(name))
            .to_arrow_table()
            .sort_by("doc_id")
        )
    actual = getattr(queries, name)(spark, medium_dir).toArrow().sort_by("doc_id")
    assert actual.schema.types == expected.schema.types
    assert actual.to_pydict() == expected.to_pydict()


@pytest.fixture(scope="module")
def outcomes(spark, side_by_side, small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("no_documents")
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}").empty_table(), folder / name
        )
    return side_by_side(lambda report: report(spark, str(folder)).collect())


@pytest.mark.parametrize("case", REPORTS)
def test_empty_input_returns_empty_report(outcomes, case):
    assert outcomes[case].result() == []


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    clean_texts = {n: generate_text(n, 200) for n in range(100, 130)}
    rejected_texts = [
        "too short",
        generate_text(200, 100).replace(" ", "### "),
        clean_texts[100].replace(" ", "\t"),
        clean_texts[101] + " with a footnote",
    ]
    rows = [
        (n, text, "en", "c")
        for n, text in [*clean_texts.items(), *enumerate(rejected_texts, 200)]
    ]
    rows += [(n, text, lang, "c") for n, text, lang, _ in EDGE_CASE_ROWS]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    tokens = corpus_pipeline.run(spark, str(tmp_path))
    decoded = [
        tuple(row) for row in bpe.decode(tokens, queries.load_vocabulary()).collect()
    ]
    expected = {*clean_texts.items(), *(EDGE_CASE_ROWS[n][:2] for n in (0, 2, 5, -1))}
    assert set(decoded) == expected
    assert len(expected) < len(decoded) < 2 * len(expected)
