"""Mix sources to target weights with weighted fair queueing, using only built-in functions.

Each source is a queue of its documents in pseudorandom order, repeated once per epoch. A document's
virtual finish time is its queue's cumulative token count, including the document itself, divided
by the source's target. When sorted by finish time, every prefix of the mix preserves the target
proportions, so the mix can be truncated at the budget (Demers, Keshav and Shenker, 1989).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermopeak.llm.documents import (
    lookup_documents,
    document_key,
    sanitized_text,
    words,
)
from thermopeak.llm.skew import running_totals
from thermopeak.operators.joins import join_dimension
from thermopeak.session import materialize


@dataclass(frozen=True)
class MixConfig:
    """Source weights, token budget and epoch limit for a data mix.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a
    sequence assigned round-robin to the sources in code point order, nulls last. ``budget`` is a
    multiple of the corpus size. No document is used more than ``max_epochs`` times; any resulting
    shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "A mix needs weights and a budget of 0 or more, and an epoch."
            )


def allocate_tokens(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Compute how many tokens each row contributes to the mix.

    ``size`` is the row's token count and defaults to its word count. Returns ``doc_id``, ``size``,
    ``source_size``, the source's ``target``, ``taken``, ``copies`` and ``source``.

    Documents are never split, and those of size 0 are never selected. A null source is treated as
    its own source, duplicate rows are queued separately, and ties are broken by hash so results
    are deterministic. Null texts have size 0, null ids are preserved, other columns are ignored,
    and empty input yields empty output.
    """
    schedule_df = _schedule_epochs(docs, config, size)
    grouped = schedule_df.groupBy(
        "slot", "doc_id", "size", "source_size", "target", "source"
    )
    return grouped.agg(F.count("position").alias("copies")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
        "source",
    )


def mix(docs: DataFrame, config: MixConfig, size: Column | None = None) -> DataFrame:
    """Return the full rows selected by :func:`allocate_tokens`, once per copy, in mix order."""
    selected_df = (
        _schedule_epochs(docs, config, size)
        .dropna(subset="position")
        .select("identity", "position")
    )
    return (
        lookup_documents(docs, materialize(selected_df), _row_key())
        .orderBy("position")
        .select("row.*")
    )


def _source_key(source: Column) -> Column:
    """Build a non-null queue key for each source that sorts the null source last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _row_key() -> Column:
    return F.struct(
        document_key().alias("document"), _source_key(F.col("source")).alias("queue")
    )


def _schedule_epochs(
    docs: DataFrame, config: MixConfig, size: Column | None
) -> DataFrame:
    """Return one row per document and epoch.

    ``position`` is the row's end offset in the mix, in tokens, or null if it is not selected.
    """
    size = (
        F.size(words(sanitized_text())) if size is None else F.greatest(size, F.lit(0))
    )
    sizes_df = materialize(
        docs.select(
            "doc_id",
            "source",
            _source_key(F.col("source")).alias("queue"),
            _row_key().alias("identity"),
            size.cast("long").alias("size"),
        ).withColumn("lot", F.xxhash64(F.lit(config.seed), "identity"))
    )
    sources, budget = _compute_source_targets(sizes_df, config)

    # Use one global running total across all queues so a large source can span partitions.
    queued_df = running_totals(
        sizes_df, ["queue", "lot", "identity"], end=F.col("size"), slot=F.lit(1)
    )
    epochs = F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
    cum_tokens = (
        F.col("epoch") * F.col("source_size") + F.col("end") - F.col("source_start")
    )
    schedule_df = (
        join_dimension(queued_df, sources, "queue")
        .withColumn("epoch", epochs)
        .withColumn(
            "finish",
            F.when(F.col("size") > 0, F.try_divide(cum_tokens, F.col("target"))),
        )
        .drop("queue", "lot", "end", "source_start")
    )
    is_eligible = F.col("finish").isNotNull()
    ordered_df = running_totals(
        schedule_df, ["finish", "slot"], position=F.when(is_eligible, F.col("size"))
    )
    position = F.col("position")
    return ordered_df.withColumn(
        "position", F.when(is_eligible & (position <= budget), position)
    )


def _compute_source_targets(
    sizes_df: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return each queue's size, start offset and target, along with the total token budget.

    Uses water-filling: sources are exhausted in order of capacity per unit weight. For each source,
    assume all earlier ones are exhausted and divide the remaining budget by the remaining weight.
    The maximum of these ratios is the actual allocation per unit weight.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    sources = sizes_df.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = running_totals(sources, ["queue"], rank=F.lit(1), source_end=size)
    sources = materialize(sources.withColumn("weight", _source_weight(config.weights)))
    total_size, total_weight = (
        n or 0 for n in sources.agg(F.sum(size), F.sum(weight)).first()
    )
    budget = config.budget * total_size

    capacity = config.max_epochs * size
    weighted_df = sources.filter(weight > 0).withColumn("depth", capacity / weight)
    totals_df = running_totals(
        weighted_df, ["depth", "queue"], supplied=capacity, weighed=weight
    )
    remaining_budget = budget - (F.col("supplied") - capacity)
    remaining_weight = F.greatest(total_weight - (F.col("weighed") - weight), weight)
    tokens_per_weight = (
        totals_df.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    return (
        sources.select(
            "queue",
            "source_size",
            (F.col("source_end") - size).alias("source_start"),
            F.least(capacity.cast("double"), tokens_per_weight * weight).alias(
                "target"
            ),
        ),
        budget,
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        queue_keys = F.array(*(_source_key(F.lit(source)) for source in weights))
        weight_map = F.map_from_arrays(
            queue_keys, F.lit([float(w) for w in weights.values()])
        )
        return F.coalesce(F.try_element_at(weight_map, F.col("queue")), F.lit(0.0))
    return F.lit([float(w) for w in weights])[
        ((F.col("rank") - 1) % len(weights)).cast("int")
    ]
