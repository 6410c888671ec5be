"""An incremental suffix index, stored as a logarithmic number of suffix array levels.

Level ``k`` covers ``2**k`` batches, with one level per set bit in the batch count (Bentley and
Saxe, 1980). Each new batch gets its own suffix array, which is scanned against every level and then
merged with levels of equal size, like a carry in binary addition. Each suffix is therefore
rewritten only a logarithmic number of times.

Each level is sharded by a hash of the suffix's prefix (``head``) and stores each prefix once.
Suffixes that share a prefix are logged separately as matches (``ties``), mostly before any shuffle,
so even a passage repeated in a third of the corpus does not create a hot shard.
"""

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopeak.llm import suffix_arrays
from thermopeak.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    run_offsets,
    slice_batches,
)
from thermopeak.llm.skew import group_round_robin
from thermopeak.llm.staging import releasing_shuffles
from thermopeak.llm.suffix_arrays import MATCH_DTYPE, WindowConfig
from thermopeak.sources.files import Folder
from thermopeak.sources.tables import Log

TEXT_BYTES_PER_SHARD = 8 * 2**20

_BLOCK_SCHEMA = "shard long, level long, records binary"
_MATCH_SCHEMA = (
    "head_hash long, id long, variant long, start int, windows short, lead short"
)
# Sentinel levels for logged matches and for the sorted runs of the incoming batch.
_TIED, _NEW = -1, -2
_SLICE_BYTES = 2 * 2**20
_RECORDS_PER_BLOCK = 2**14


class SuffixIndex:
    """A suffix index stored at ``path``, which must always be opened with the same settings.

    ``shards`` should be the final corpus size divided by ``TEXT_BYTES_PER_SHARD``. ``min_bytes`` is
    the minimum match length. Unless the caller guarantees ``unique_ids``, every entry also stores a
    hash of its text to distinguish documents with duplicate or null ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        shards: int,
        min_bytes: int = 100,
        unique_ids: bool = False,
    ):
        if not 1 <= min_bytes <= 1000:
            raise ValueError("A match must have from 1 to 1,000 bytes at least.")
        self.shape = WindowConfig(window=min_bytes, head=min(32, (min_bytes + 1) // 2))
        self._spark = spark
        self._shards = shards
        self._unique_ids = unique_ids
        self._settings = [shards, min_bytes, unique_ids]
        self._log = Log(spark, path)
        self._batches = self._batches_at_opening = len(self._log.numbers())
        if self._batches and self._log.note() != self._settings:
            raise ValueError(f"{path} was built with the settings {self._log.note()}.")

    @property
    def levels(self) -> list[int]:
        """The levels in use."""
        return [
            level
            for level in range(self._batches.bit_length())
            if self._batches >> level & 1
        ]

    def texts(self, docs: DataFrame) -> DataFrame:
        """Select ``doc_id``, the document key (``id``, ``variant``) and the text as ``bytes``."""
        text = F.coalesce("text", F.lit("")).cast("binary")
        variant = (
            F.lit(0) if self._unique_ids else F.xxhash64(F.col("doc_id").isNull(), text)
        )
        return docs.select(
            "doc_id",
            F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"),
            variant.cast("long").alias("variant"),
            text.alias("bytes"),
        )

    def add(self, docs: DataFrame) -> int:
        """Index a batch and return its batch id. A failed call commits nothing."""
        shape = self.shape
        target_level = min(set(range(len(self.levels) + 1)) - set(self.levels))
        folders = [self._level_folder(level) for level in self.levels]
        build_runs = functools.partial(
            _build_sorted_runs, shape=shape, shards=self._shards
        )
        runs = self.texts(docs).drop("doc_id").mapInArrow(build_runs, _BLOCK_SCHEMA)
        shards = group_round_robin(runs.union(self._read(folders)), "shard")
        merged = shards.applyInArrow(
            lambda blocks: _merge_shard(blocks, shape, target_level), _BLOCK_SCHEMA
        )
        with releasing_shuffles(self._spark):
            self._log.append(self._batches, merged, ["level"], note=self._settings)

        for level in range(target_level):
            if self._written_by(level) >= self._batches_at_opening:
                Folder(self._spark, self._log.path).remove(self._level_folder(level))
        self._batches += 1
        return self._batches - 1

    def ties(self, from_batch: int = 0) -> DataFrame:
        """Return the suffixes that share a prefix with one from batch ``from_batch`` or later."""

        def read_matches(batches: range) -> DataFrame:
            blocks = self._read([f"commit={batch}/level={_TIED}" for batch in batches])
            return blocks.select("records").mapInArrow(_unpack_matches, _MATCH_SCHEMA)

        recent_matches = read_matches(range(from_batch, self._batches))
        if not from_batch:
            return recent_matches
        prefix_hashes = recent_matches.select("head_hash").distinct()
        return recent_matches.union(
            read_matches(range(from_batch)).join(
                prefix_hashes, "head_hash", "left_semi"
            )
        )

    def _written_by(self, level: int) -> int:
        return (self._batches >> level << level) - 1

    def _level_folder(self, level: int) -> str:
        return f"commit={self._written_by(level)}/level={level}"

    def _read(self, subfolders: Sequence[str]) -> DataFrame:
        folder = Folder(self._spark, self._log.path)
        paths = [f"{folder.path}/{name}" for name in subfolders if folder.has(name)]
        reader = self._spark.read.schema(_BLOCK_SCHEMA)
        blocks = (reader.option("basePath", folder.path) if paths else reader).parquet(
            *paths
        )
        return blocks.select("shard", "level", "records")


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], shape: WindowConfig, shards: int
) -> Iterator[pa.RecordBatch]:
    """Build a sorted suffix array for each slice of texts and hash-partition it into shards."""
    for batch in slice_batches(batches, "bytes", _SLICE_BYTES):
        entries = suffix_arrays.sample_suffixes(*flatten_bytes(batch["bytes"]), shape)
        entries["variant"] = batch["variant"].to_numpy()[entries["id"]]
        entries["id"] = batch["id"].to_numpy()[entries["id"]]
        entries, matches = suffix_arrays.merge([entries])
        arbitrary_shard = (
            hash((batch["id"][0].as_py(), batch["variant"][0].as_py())) % shards
        )
        yield _pack_blocks(arbitrary_shard, _TIED, matches)

        shard_ids = (suffix_arrays.hash_prefixes(entries) % shards).astype(np.int64)
        order = np.argsort(shard_ids, kind="stable")
        runs = run_offsets(shard_ids[order])
        records = to_binary_array(
            entries.take(order).view(np.uint8), runs * entries.itemsize
        )
        yield _to_block_batch(shard_ids[order[runs[:-1]]], _NEW, records)


def _merge_shard(blocks: pa.Table, shape: WindowConfig, target_level: int) -> pa.Table:
    """Merge a shard's new entries with levels below ``target_level``; scan the rest for matches."""

    def get_records(level: int) -> pa.Array:
        return (
            blocks["records"].filter(pc.equal(blocks["level"], level)).combine_chunks()
        )

    def unpack_level(level: int) -> np.ndarray:
        packed = get_records(level).to_pylist()
        return np.concatenate(
            [suffix_arrays.unpack(block, shape.entry) for block in packed]
        )

    shard = blocks["shard"][0].as_py()
    levels = set(blocks["level"].to_pylist()) - {_NEW, _TIED}
    new, batch_matches = suffix_arrays.merge(
        [flatten_bytes(get_records(_NEW))[0].view(shape.entry)]
    )
    scan_matches = [
        suffix_arrays.find_matches(new, unpack_level(level))
        for level in levels
        if level > target_level
    ]
    merged, merge_matches = suffix_arrays.merge(
        [new, *(unpack_level(k) for k in levels if k < target_level)]
    )
    return pa.Table.from_batches(
        [
            _pack_blocks(shard, target_level, merged),
            _pack_blocks(
                shard,
                _TIED,
                np.concatenate([batch_matches, *scan_matches, merge_matches]),
            ),
            _to_block_batch(shard, _TIED, get_records(_TIED)),
        ]
    )


def _pack_blocks(shard: int, level: int, records: np.ndarray) -> pa.RecordBatch:
    starts = range(0, len(records), _RECORDS_PER_BLOCK)
    packed = [
        suffix_arrays.pack(records[start : start + _RECORDS_PER_BLOCK])
        for start in starts
    ]
    return _to_block_batch(shard, level, pa.array(packed, pa.binary()))


def _to_block_batch(
    shard: int | np.ndarray, level: int, records: pa.Array
) -> pa.RecordBatch:
    shards = np.full(len(records), shard)
    levels = np.full(len(records), level)
    return pa.record_batch({"shard": shards, "level": levels, "records": records})


def _unpack_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["records"].to_pylist():
            matches = suffix_arrays.unpack(block, MATCH_DTYPE)
            yield pa.record_batch(
                {
                    name: np.ascontiguousarray(matches[name])
                    for name in MATCH_DTYPE.names
                }
            )
