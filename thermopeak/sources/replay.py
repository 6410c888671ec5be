"""Replay a stored feed to a job in several batches, to simulate live traffic or a restart."""

import itertools
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopeak.defaults import WINDOW_MS
from thermopeak.functions.times import window_start
from thermopeak.sources.tables import Log


def find_peak_traffic_time(df: DataFrame, size_ms: int = WINDOW_MS) -> int:
    """Return the midpoint of the arrival times in the busiest window, in epoch microseconds.

    This is the worst-case time for a job to stop. Returns 0 for an empty feed.
    """
    micros = F.unix_micros("arrived_at")
    peak_window = (
        df.groupBy(window_start("arrived_at", size_ms))
        .agg(
            F.count("*").alias("rows"),
            F.min(micros).alias("first"),
            F.max(micros).alias("last"),
        )
        .orderBy(F.desc("rows"), "window_start_ms")
        .first()
    )
    return (peak_window["first"] + peak_window["last"]) // 2 if peak_window else 0


def compute_split_times(df: DataFrame, num_parts: int) -> list[int]:
    """Return arrival times, in epoch microseconds, that split a feed into roughly equal parts."""
    quantiles = [i / num_parts for i in range(1, num_parts)]
    return (
        df.agg(F.percentile_approx(F.unix_micros("arrived_at"), quantiles)).first()[0]
        or []
    )


def replay_deliveries(
    df: DataFrame, inbox: str, split_times: Sequence[int]
) -> Iterator[bool]:
    """Append the rows missing from ``inbox``, unchanged: one batch per split time, then the rest.

    After each batch, yields whether the feed is complete, so the caller can run its job.
    """
    log, first_commit = Log(df.sparkSession, inbox), 0
    if existing_commits := log.numbers():
        df = df.exceptAll(log.read(existing_commits))
        first_commit = existing_commits[-1] + 1
    arrival_us = F.unix_micros("arrived_at")
    bounds = [-(2**63), *split_times, 2**63 - 1]
    for i, (lower, upper) in enumerate(itertools.pairwise(bounds)):
        log.append(
            first_commit + i, df.filter((arrival_us > lower) & (arrival_us <= upper))
        )
        yield i == len(split_times)
