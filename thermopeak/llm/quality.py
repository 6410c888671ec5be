"""Threshold-based quality rules, compiled into a single projection of built-in functions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermopeak.llm.documents import (
    WHITE_SPACE,
    let,
    sanitized_text,
    word_ngrams,
    words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# The most common stop words in English, German, Spanish and French, one language per line.
STOP_WORDS = """
    the of and to a in is that for it as was with be by on not he this are or at from have
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la que el en y a los del se las por un para con no una su al es
    de la le et les des en un du une que est pour qui dans par plus pas au sur
""".split()


class Rule(NamedTuple):
    """Requires ``least <= measure <= most`` for texts with at least ``from_words`` words."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")
    from_words: int = 0


DEFAULT_RULES = (
    Rule("mean_word_length", least=2, most=15),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.02, from_words=50),
    Rule("dup_line_ratio", most=0.5),
    Rule("bullet_line_ratio", most=0.9, from_words=50),
    Rule("ellipsis_line_ratio", most=0.5, from_words=50),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Compute quality metrics for each text and check them against ``rules``, without a shuffle.

    Returns ``doc_id``, the counts and ratios available to rules, ``base_failed`` (fewer than ten
    words, or over 20% of words in repeated 5-grams), ``failed_rules`` and ``kept``. Null or empty
    texts score 0 on every metric and fail. Rows are evaluated independently, so duplicate rows and
    null ids get no special handling. Long texts are not truncated, other columns are ignored, and
    empty input yields empty output.
    """
    results_df = docs.select(
        "doc_id", _quality_result(rules, stop_words).alias("verdict")
    )
    return results_df.select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, preserving all input columns."""
    return docs.filter(_quality_result(rules, stop_words)["kept"])


def _quality_result(rules: Sequence[Rule], stop_words: Sequence[str]) -> Column:
    lines = F.filter(F.split(sanitized_text(), "\n"), lambda line: _trim(line) != "")
    parsed = F.struct(words(sanitized_text()).alias("words"), lines.alias("lines"))
    counters = {
        "n_words": lambda text: F.size(text.words),
        "word_chars": lambda text: F.length(F.concat_ws("", text.words)),
        "n_symbols": lambda _: F.regexp_count(sanitized_text(), F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": lambda text: F.size(text.lines)
        - F.size(F.array_distinct(text.lines)),
        "n_repeat_words": lambda text: let(
            word_ngrams(text.words, REPEAT_WINDOW), _count_repeated_words
        ),
        "n_stop_words": lambda text: _count_matching(
            text.words, lambda w: F.lower(w).isin(*stop_words)
        ),
        "n_lines": lambda text: F.size(text.lines),
        "n_bullet_lines": lambda text: _count_matching(text.lines, _is_bullet),
        "n_ellipsis_lines": lambda text: _count_matching(
            text.lines, _ends_with_ellipsis
        ),
    }

    def compute_counts(text: Column) -> Column:
        return _to_struct(
            {name: counter(text).cast("long") for name, counter in counters.items()}
        )

    return let(
        let(parsed, compute_counts),
        lambda counts: _evaluate_rules(
            {name: counts[name] for name in counters}, rules
        ),
    )


def _evaluate_rules(counts: dict[str, Column], rules: Sequence[Rule]) -> Column:
    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    ratios = {
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "word_chars"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ratio("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ratio("n_ellipsis_lines", "n_lines"),
    }
    metrics = counts | ratios
    n_words = counts["n_words"]

    def check_rule(rule: Rule) -> Column:
        if rule.measure not in metrics:
            raise ValueError(
                f"No measure is called {rule.measure}; there are {list(metrics)}."
            )
        out_of_range = ~metrics[rule.measure].between(rule.least, rule.most)
        return F.when((n_words >= rule.from_words) & out_of_range, rule.measure)

    failed = F.array_compact(F.array(*map(check_rule, rules)).cast("array<string>"))
    is_repetitive = 100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    passed = ~base_failed & (F.size(failed) == 0)
    return _to_struct(
        metrics | {"base_failed": base_failed, "failed_rules": failed, "kept": passed}
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated n-gram windows, sorting to make duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            prev_entry = F.get(sorted_windows, idx - 1)
            next_entry = F.get(sorted_windows, idx + 1)
            return (entry.window == prev_entry.window) | (
                entry.window == next_entry.window
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, idx: Column) -> Column:
            return F.least(start - F.get(starts, idx - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, n: acc + n
        )

    indexed = F.transform(
        windows, lambda window, idx: _to_struct({"window": window, "start": idx})
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    starts = let(F.sort_array(indexed), find_duplicate_starts)
    return F.when(all_distinct, 0).otherwise(let(starts, count_covered_words))


def _is_bullet(line: Column) -> Column:
    return F.left(_trim(line), F.lit(2)).isin("- ", "* ", "• ")


def _ends_with_ellipsis(line: Column) -> Column:
    return _trim(line).endswith("...") | _trim(line).endswith("…")


def _trim(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))


def _count_matching(items: Column, predicate) -> Column:
    return F.size(F.filter(items, predicate))


def _to_struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
