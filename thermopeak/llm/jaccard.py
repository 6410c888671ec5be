"""An exact Jaccard self-join on word n-grams, computed as a blocked sparse matrix product.

The matrix has one row per distinct shingle set and one column per shingle, keyed by a 64-bit hash.
Multiplying it by its transpose gives the intersection sizes. At threshold ``t``, a set of size
``s`` can have at most ``s - ceil(t * s)`` shingles missing from a matching set. This bound, the
*slack*, prunes nearly all of the product before it is computed:

1. A document with more exclusive shingles than its slack is excluded from the matrix.
2. The rarest column shared by two matching rows is among the ``slack + 1`` rarest of each, their
   *prefixes* (Bayardo, Ma and Srikant, 2007). The later its position in a row, the smaller the
   possible overlap and the smaller the match must be. A cell is *leading* if it allows a match as
   large as its own row, so that column must be leading in the smaller of the two rows (Xiao, Wang,
   Lin and Yu, 2008).
3. Rows with similar prefixes are packed into blocks of bounded size. Two blocks are multiplied only
   if they pass these prefix and positional filters.
4. In a large group of near-duplicates, the rows close to its centre are guaranteed to match, so
   their links are counted without pairwise comparison.
"""

import functools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermopeak.llm.arrays import to_list_array, lengths_to_offsets, slice_batches
from thermopeak.llm.cliques import build_clique_edges, find_cliques
from thermopeak.llm.documents import (
    lookup_documents,
    doc_id_from_key,
    document_key,
    sanitized_text,
)
from thermopeak.llm.hashing import shingle_sets
from thermopeak.llm.incidence import EDGE_SCHEMA, link_tiles
from thermopeak.llm.skew import salted_join, shuffle_partitions
from thermopeak.llm.staging import Stage, staging
from thermopeak.operators.graphs import connected_components
from thermopeak.session import materialize

BLOCK_ROWS = 2048
BLOCK_CELLS = 2**19

_SLICE_BYTES = 2**20


def similarity_join(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """Link documents whose ``n``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component,
    nulls last) and ``n_links`` (the number of other rows linked directly). ASCII letters are
    lowercased. A text with fewer than ``n`` words yields one shingle; a text with no words yields
    none and matches nothing. Repeated rows are treated as duplicates of each other.

    Runtime is linear in the size of a large group if its texts are identical, are clear
    near-duplicates, or share only boilerplate. Texts too close to the threshold for the bounds to
    resolve are compared with their entire group. Texts are never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    clusters = _cluster_documents(docs, n, threshold, count_links=True)
    return clusters.select(
        doc_id_from_key(F.col("identity")).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        doc_id_from_key(F.col("leader")).alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`similarity_join` component, with all columns.

    Link counts are not needed, so blocks known to be in the same component are not multiplied, and
    runtime is linear in the size of a large group of near-duplicates.
    """
    clusters = _cluster_documents(docs, n, threshold, count_links=False)
    representatives = clusters.select(F.col("leader").alias("identity")).distinct()
    return lookup_documents(docs, representatives, document_key()).select("row.*")


def _cluster_documents(
    docs: DataFrame, n: int, threshold: float, count_links: bool
) -> DataFrame:
    """Return ``identity``, ``size``, ``n_links`` and the component ``leader`` per input row."""
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1."
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    with staging(docs.sparkSession) as stage:
        sets = stage(
            _build_shingle_sets(
                docs,
                stage(_count_exclusive_shingles(docs, n, exact_threshold)),
                n,
                exact_threshold,
            )
        )
        candidates = sets.dropna(subset="set_hash")
        matrix = candidates.groupBy("set_hash", "size").agg(
            F.first("columns").alias("columns"),
            F.min("identity").alias("leader"),
            F.count("*").alias("copies"),
        )
        matrix = stage(matrix.withColumn("row", F.monotonically_increasing_id()))
        links = _BlockSimilarityJoin(matrix, exact_threshold, stage).links(count_links)
        set_summary = stage(_summarize_components(matrix, links, stage))

        members = candidates.select("identity", "size", "set_hash")
        singletons = sets.filter(F.col("set_hash").isNull()).select(
            "identity",
            "size",
            F.col("identity").alias("leader"),
            F.lit(0).alias("n_links"),
        )
        joined = salted_join(members, set_summary, "set_hash", "identity").drop(
            "set_hash"
        )
        return materialize(joined.unionByName(singletons))


def _count_exclusive_shingles(
    docs: DataFrame, n: int, threshold: Fraction
) -> DataFrame:
    """For each row with a unique id, return a lower bound on its number of exclusive shingles.

    Only whether the count exceeds the slack matters, so it is limited to a band of the hash range
    twice as wide as the slack fraction. An undercount just means the document is not pruned early.
    """
    band_end = min(2**63 - 1, -(2**63) + int(2 * (1 - threshold) * 2**64))

    def extract_band_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            shingles, offsets = shingle_sets(batch["text"], n)
            band_indices = np.flatnonzero(shingles < band_end)
            band_shingles = to_list_array(
                shingles[band_indices], np.searchsorted(band_indices, offsets)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "columns": band_shingles})

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    exclusive_counts = (
        texts.mapInArrow(extract_band_shingles, "doc_id long, columns array<long>")
        .select("doc_id", F.explode("columns").alias("column"))
        .groupBy("column")
        .agg(F.count("*").alias("height"), F.max("doc_id").alias("doc_id"))
        .filter("height = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    return exclusive_counts.join(
        docs.groupBy("doc_id").count().filter("count = 1"), "doc_id", "left_semi"
    )


def _build_shingle_sets(
    docs: DataFrame, exclusive_counts: DataFrame, n: int, threshold: Fraction
) -> DataFrame:
    """Return each row's ``size``, plus ``columns`` and ``set_hash`` if it is a match candidate."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            shingles, offsets = shingle_sets(batch["text"], n)
            sizes = np.diff(offsets)
            scaled_max_overlap = (
                sizes - batch["own"].to_numpy()
            ) * threshold.denominator
            is_candidate = (sizes > 0) & (
                scaled_max_overlap >= sizes * threshold.numerator
            )
            hashes = [
                xxhash.xxh3_128_digest(shingles[start:end]) if should_hash else None
                for start, end, should_hash in zip(offsets, offsets[1:], is_candidate)
            ]
            candidate_shingles = to_list_array(
                shingles[np.repeat(is_candidate, sizes)],
                lengths_to_offsets(sizes * is_candidate),
            )
            fields = {
                "size": sizes,
                "set_hash": pa.array(hashes, pa.binary()),
                "columns": candidate_shingles,
            }
            yield pa.record_batch({"identity": batch["identity"], **fields})

    # Avoid broadcasting the counts: they grow with the corpus and only look small when compressed.
    texts = (
        docs.select("doc_id", "text")
        .join(exclusive_counts.hint("merge"), "doc_id", "left")
        .fillna(0, "own")
    )
    texts = texts.select(
        document_key().alias("identity"), sanitized_text().alias("text"), "own"
    )
    key_type = texts.schema["identity"].dataType.simpleString()
    schema = f"identity {key_type}, size long, set_hash binary, columns array<long>"
    return texts.mapInArrow(shingle_batches, schema)


class _BlockSimilarityJoin:
    """Blocked similarity self-join over matrix rows, with each step materialized by ``stage``."""

    def __init__(self, matrix: DataFrame, threshold: Fraction, stage: Stage):
        self._matrix = matrix
        self._threshold = threshold
        self._stage = stage
        self._prefixes = stage(self._shared(stage(self._find_prefixes())))

    def links(self, complete: bool) -> DataFrame:
        """Return edges that preserve connectivity. ``links`` totals are exact only if ``complete``.

        Rows are grouped by their most frequent leading column, which near-duplicates usually share.
        A few products per block identify the large components. These become ``settled`` groups,
        which skip comparisons within the group. If ``complete``, only their cliques are settled.
        """
        top_column_hash = F.xxhash64(
            F.max(F.struct(_can_match_larger_set(), "height", "column"))
        )
        groups = self._prefixes.groupBy("row", "size").agg(
            _group_key(top_column_hash, settled=False)
        )
        assignments = self._place(self._stage(groups))
        if assignments.filter("parts > 1").isEmpty():
            return self._multiply(assignments, self._tiles(assignments))

        known_edges = self._multiply(assignments, self._probes(assignments))
        settled = self._large_components(known_edges)
        if complete:
            settled = self._stage(
                find_cliques(self._matrix.join(settled, "row"), self._threshold)
            )
            known_edges = self._stage(build_clique_edges(settled))
        assignments = self._place(
            self._stage(_regroup_by_component(assignments, settled))
        )
        return known_edges.union(self._multiply(assignments, self._tiles(assignments)))

    def _shared(self, cells: DataFrame) -> DataFrame:
        """Keep cells whose column occurs more than once, adding its frequency as ``height``.

        Materializing the frequencies first lets adaptive execution split skewed join partitions.
        """
        frequencies = (
            cells.groupBy("column")
            .agg(F.count("*").alias("height"))
            .filter("height > 1")
        )
        return cells.join(self._stage(frequencies), "column")

    def _find_prefixes(self) -> DataFrame:
        """Return each row's rarest shared columns. Exclusive columns count against its slack.

        ``max_partner`` is the maximum size of a matching set that shares no rarer column.
        """
        cells = self._matrix.select("row", "size", F.explode("columns").alias("column"))
        columns_by_frequency = F.sort_array(
            F.collect_list(F.struct("height", "column"))
        )["column"]
        rows = self._shared(cells).repartition("row").groupBy("row", "size")
        numerator, denominator = self._threshold.as_integer_ratio()
        min_overlap = F.expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        )
        prefix_length = F.greatest(F.size("columns") - min_overlap + 1, F.lit(0)).cast(
            "int"
        )
        prefix = F.posexplode(F.slice("columns", 1, prefix_length)).alias(
            "rarer", "column"
        )
        max_match_size = F.expr(
            f"bigint(shared - rarer) * {numerator + denominator} div {numerator} - size"
        )
        return (
            rows.agg(columns_by_frequency.alias("columns"))
            .select("row", "size", F.size("columns").alias("shared"), prefix)
            .select("row", "size", "column", max_match_size.alias("max_partner"))
        )

    def _place(self, rows: DataFrame) -> DataFrame:
        """Assign each row to a ``block`` within its group. Blocks sort by group size."""
        cell_count = F.sum("size")
        n_blocks = F.ceil(
            F.greatest(F.count("*") / BLOCK_ROWS, cell_count / BLOCK_CELLS)
        )
        group_sizes = rows.groupBy("bundle").agg(
            cell_count.alias("cells"), n_blocks.alias("parts")
        )
        block = F.struct(
            "cells", "bundle", F.pmod(F.xxhash64("row"), "parts").alias("part")
        )
        joined = salted_join(rows, group_sizes, "bundle", "row")
        return self._stage(joined.select("row", "size", "parts", block.alias("block")))

    def _probes(self, assignments: DataFrame) -> DataFrame:
        """Pair each large group's blocks with its first block, and first blocks with each other."""
        large_groups = assignments.filter("parts > 1")
        block = F.col("block")
        paired_blocks = F.explode(
            F.array(block, block.withField("part", F.lit(0).cast("long")))
        )
        intra_group_tiles = large_groups.select(
            block.alias("host"), paired_blocks.alias("guest")
        )
        return intra_group_tiles.union(
            self._tiles(large_groups.filter("block.part = 0"))
        ).distinct()

    def _large_components(self, links: DataFrame) -> DataFrame:
        """Return ``row``, ``component`` and ``n_rows`` for components large enough to regroup."""
        components = _find_components(links, self._stage)
        sizes = components.groupBy("component").agg(F.count("*").alias("n_rows"))
        large_components = sizes.filter(F.col("n_rows") > BLOCK_ROWS // 16)
        return self._stage(
            salted_join(components, large_components, "component", "row")
        )

    def _tiles(self, assignments: DataFrame) -> DataFrame:
        """Return block pairs to multiply. The smaller (``guest``) is shuffled to its ``host``."""
        group = F.col("block").dropFields("part").alias("bundle")
        size_bounds = (
            self._prefixes.join(assignments.select("row", group), "row")
            .groupBy("column", "bundle")
            .agg(
                F.min("size").alias("least"),
                F.max("max_partner").alias("max_partner"),
                F.max(_can_match_larger_set()).alias("leads"),
            )
        )
        pair_cols = "a.bundle", "b.bundle"
        candidate_pairs = (
            size_bounds.filter("leads")
            .alias("a")
            .join(size_bounds.alias("b"), "column")
            .filter("a.max_partner >= b.least AND b.max_partner >= a.least")
            .filter("a.bundle != b.bundle OR NOT a.bundle.bundle.settled")
            .select(
                F.greatest(*pair_cols).alias("hosts"),
                F.least(*pair_cols).alias("guests"),
            )
            .distinct()
        )
        blocks = assignments.select(group, "block").distinct()
        return (
            candidate_pairs.join(blocks.toDF("hosts", "host"), "hosts")
            .join(blocks.toDF("guests", "guest"), "guests")
            .filter("host >= guest")
            .select("host", F.explode(F.array("host", "guest")).alias("guest"))
            .distinct()
        )

    def _multiply(self, assignments: DataFrame, tiles: DataFrame) -> DataFrame:
        members = F.collect_list(F.struct("row", "copies", "columns")).alias("members")
        rows = self._matrix.join(
            assignments.select("row", F.col("block").alias("guest")), "row"
        )
        return self._stage(
            tiles.join(rows.groupBy("guest").agg(members), "guest")
            .repartition(shuffle_partitions(tiles.sparkSession), "host")
            .sortWithinPartitions("host", F.col("guest") != F.col("host"))
            .select("host", "members")
            .mapInArrow(
                functools.partial(link_tiles, threshold=self._threshold), EDGE_SCHEMA
            )
        )


def _can_match_larger_set() -> Column:
    return F.col("max_partner") >= F.col("size")


def _group_key(name: Column, settled: bool) -> Column:
    return F.struct(F.lit(settled).alias("settled"), name.alias("name")).alias("bundle")


def _regroup_by_component(assignments: DataFrame, settled: DataFrame) -> DataFrame:
    """Reassign the ``settled`` rows to one group per ``component``."""
    component = F.col("component")
    group = F.when(component.isNull(), F.col("block.bundle"))
    group = group.otherwise(_group_key(component, settled=True))
    return assignments.join(settled, "row", "left").select(
        "row", "size", group.alias("bundle")
    )


def _find_components(links: DataFrame, stage: Stage) -> DataFrame:
    """Return the connected ``component`` of each ``row`` that has a link.

    The edges mostly form stars. Labelling each row with its minimum neighbour contracts them, so
    the general connected components algorithm only processes the few edges between stars.
    """
    stars = stage(links.groupBy("row").agg(F.min("neighbour").alias("node")))
    contracted_edges = (
        links.join(stars, "row")
        .join(stars.toDF("neighbour", "star"), "neighbour")
        .select("node", F.col("star").alias("neighbour"))
    )
    merged = salted_join(
        stars, connected_components(contracted_edges), "node", "row", "left"
    )
    return stage(
        merged.select("row", F.coalesce("component", "node").alias("component"))
    )


def _summarize_components(
    matrix: DataFrame, links: DataFrame, stage: Stage
) -> DataFrame:
    """Return the component ``leader`` and per-document ``n_links`` for each ``set_hash``."""
    rows = (
        matrix.join(_find_components(links, stage), "row", "left")
        .join(links.groupBy("row").agg(F.sum("links").alias("links")), "row", "left")
        .select(
            "set_hash",
            "leader",
            F.coalesce("component", "row").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    rows = stage(rows)
    representatives = rows.groupBy("component").agg(F.min("leader").alias("leader"))
    return salted_join(
        rows.drop("leader"), representatives, "component", "set_hash"
    ).drop("component")
