"""Test quality rules against a brute-force reference and at their thresholds."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    create_edge_case_documents,
    generate_text,
    split_words,
)
from thermopeak.llm.quality import Rule, assess_quality, filter_by_quality

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_metrics(doc_id: int, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    word_chars = sum(map(len, words))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "#\r\n",
        "\t",
        "é ",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(150)]
    actual = assess_quality(documents(spark, rows)).select(*BASE_COLUMNS).collect()
    assert in_order(actual) == [reference_metrics(*row) for row in rows]


def test_edge_case_rows_are_assessed_independently(spark):
    docs = create_edge_case_documents(spark)
    expected = in_order(reference_metrics(*row[:2]) for row in EDGE_CASE_ROWS)
    assert in_order(assess_quality(docs).select(*BASE_COLUMNS).collect()) == expected
    filtered = filter_by_quality(docs)
    assert filtered.columns == docs.columns
    assert Counter(row.doc_id for row in filtered.collect()) == {
        1: 3,
        2: 1,
        None: 2,
        6: 1,
    }


def test_reports_failed_rules_per_document(spark):
    lines = [generate_text(seed, 10) for seed in range(8)]
    text_by_rule = {
        None: "\n".join(lines),
        "symbol_ratio": generate_text(1, 60).replace(" ", " | "),
        "mean_word_length": generate_text(1, 20).replace(" ", "x" * 20 + " "),
        "stop_word_ratio": " ".join(f"item{n}" for n in range(50)),
        "dup_line_ratio": "".join(f"{line}\nmenu\nmenu\n" for line in lines),
        "bullet_line_ratio": "\n".join(f" - {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}..." for line in lines),
    }
    actual = (
        assess_quality(documents(spark, enumerate(text_by_rule.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.failed_rules for row in actual] == [
        [name] if name else [] for name in text_by_rule
    ]
    assert [row.kept for row in actual] == [name is None for name in text_by_rule]


def test_thresholds_are_inclusive_and_base_rules_always_apply(spark):
    docs = documents(spark, [(n, generate_text(n, n)) for n in (9, 10, 11, 12)])
    filtered = filter_by_quality(docs, [Rule("n_words", most=11)])
    assert {row.doc_id for row in filtered.collect()} == {10, 11}
    assert filter_by_quality(docs, []).count() == 3
    with pytest.raises(ValueError, match="No measure"):
        assess_quality(docs, [Rule("beauty")])


def test_plan_has_no_shuffle_or_python_udfs(spark, small_dir, capsys):
    assess_quality(spark.read.parquet(f"{small_dir}/documents.parquet")).explain()
    assert not re.search("Exchange|Python|Arrow|Generate", capsys.readouterr().out)
