"""Frequent phrase mining with dynamic itemset counting (Brin et al., 1997).

The corpus is hash-partitioned into a few shards, which are scanned round-robin, one per step. Single words are counted
from the first step. A longer phrase becomes a candidate as soon as both its prefix (without the last word) and its
suffix (without the first word) reach the threshold, and is then counted for exactly one cycle over the shards. All
phrase lengths therefore share the same scans instead of requiring one full pass each.

Candidates are never materialised. A bounded hash table records the step at which each phrase became frequent, which
determines the phrases to count at each position in a text. Counters are also keyed by hash. Collisions in either can
only overestimate a frequency, so a final pass reconstructs the phrase strings and removes false positives using exact
counts.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.llm.arrays import GOLDEN_RATIO_64, mix64, run_starts
from itinera.llm.documents import CHUNK_BYTES, chunks
from itinera.llm.texts import Texts, byte_class
from itinera.operators.joins import union_all
from itinera.operators.sizing import file_bytes
from itinera.sources.scratch import new_scratch_path, staged

SHARDS = 3

# Approximate stored bytes per one-byte hash table cell, within the limits below. A fuller table admits more candidates.
BYTES_PER_CELL = 32
MIN_CELLS, MAX_CELLS = 2**18, 2**27

# Approximate stored bytes per aggregation bucket, buckets per task, and how many occurrences a task sorts at a time.
BYTES_PER_BUCKET, BUCKETS_PER_TASK = 2**22, 32
OCCURRENCES_AT_ONCE = 2**22

# Chunk size for reconstructing phrase strings, and how many chunks a task pre-aggregates before the shuffle.
SPELLING_BYTES, SPELLINGS_AT_ONCE = 2**22, 16
SPELLING_BYTES_PER_TASK = 2**24

_PHRASE_DELIMITER_BYTES = byte_class(rb"[.,;:!?\x0A-\x0D]")
_WORD_BYTES = byte_class(rb"[^.,;:!?\x09-\x0D\x20]")

# Flag bit for maximum-length phrases, which are never extended. The lower bits of a per-bucket key come from the hash.
_LONGEST = 1 << 26
_COUNT_MASK = 2**32 - 1
_PACKED_COUNTS_SCHEMA = "bucket bigint, size bigint, pack binary"


class _Occurrences(NamedTuple):
    """Occurrences of same-length phrases in a batch: start indices, hashes, activation steps and a `frequent` mask."""

    starts: np.ndarray
    hashes: np.ndarray
    active_since: np.ndarray
    frequent: np.ndarray


class _Batch:
    """A batch of texts split into words. Hashes are seeded by language so that each language is counted separately."""

    def __init__(self, rows: pa.RecordBatch):
        texts = Texts(rows["text"], lower=True)
        self.languages = rows["lang"]
        self.words = texts.runs(_WORD_BYTES)
        self._hashes = mix64(
            self.words.hashes()
            + np.repeat(rows["seed"].to_numpy().view(np.uint64), self.words.counts)
        )
        self._continues = np.ones(len(self.words) + 1, bool)
        self._continues[
            np.searchsorted(
                self.words.starts, np.flatnonzero(texts.flags(_PHRASE_DELIMITER_BYTES))
            )
        ] = False

    def activated(self, table: np.ndarray, max_length: int) -> Iterator[_Occurrences]:
        """Yield the occurrences of the candidates activated so far, for each length from 1 to `max_length` words."""
        starts = np.arange(len(self.words))
        hashes = self._hashes
        active_since = np.zeros(len(self.words), np.uint8)
        for length in range(1, max_length + 1):
            frequent_since = table[hashes.view(np.int64) & (len(table) - 1)]
            frequent = frequent_since > 0
            yield _Occurrences(starts, hashes, active_since, frequent)
            adjacent = self._continues[1:-1] if length == 1 else np.diff(starts) == 1
            extendable = np.flatnonzero(frequent[:-1] & frequent[1:] & adjacent)
            active_since = np.maximum(active_since, frequent_since)
            starts = starts[extendable]
            active_since = np.maximum(active_since[:-1], active_since[1:])[extendable]
            hashes = mix64(
                hashes[extendable] * GOLDEN_RATIO_64 + self._hashes[starts + length]
            )

    def spelt_out(self, table: np.ndarray, max_length: int) -> pa.Table:
        """Return (lang, phrase, words, hash, count) for potentially frequent phrases and each text's empty phrase."""

        def to_table(
            langs: pa.Array,
            phrases: pa.Array,
            n_words: int,
            hashes: np.ndarray,
            counts: np.ndarray,
        ) -> pa.Table:
            columns = (
                langs,
                phrases.cast(pa.string()),
                np.full(len(counts), n_words, np.int32),
                hashes,
                counts,
            )
            return pa.table(list(columns), ["lang", "phrase", "words", "hash", "count"])

        n_texts = len(self.languages)
        codes = self.words.codes()
        text_idx = self.words.owners
        tables = [
            to_table(
                self.languages,
                pa.repeat("", n_texts),
                0,
                np.zeros(n_texts, np.uint64),
                self.words.counts,
            )
        ]
        phrase_ids = (
            self.languages.dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)[text_idx]
        )
        for length, occurrences in enumerate(self.activated(table, max_length), 1):
            starts, hashes = (
                occurrences.starts[occurrences.frequent],
                occurrences.hashes[occurrences.frequent],
            )
            # Assign phrase ids by dictionary-encoding (prefix id, last word) pairs.
            encoded = pa.array(
                phrase_ids[starts] << 32 | codes[starts + length - 1]
            ).dictionary_encode()
            phrase_ids[starts], examples = encoded.indices, np.zeros(
                len(encoded.dictionary), np.int64
            )
            examples[phrase_ids[starts]] = np.arange(len(starts))
            words = (
                self.words.contents(starts[examples] + offset)
                for offset in range(length)
            )
            phrases = pc.binary_join_element_wise(
                *words, pa.scalar(b" ", pa.large_binary())
            )
            languages = self.languages.take(text_idx[starts[examples]])
            tables.append(
                to_table(
                    languages,
                    phrases,
                    length,
                    hashes[examples],
                    np.bincount(phrase_ids[starts]),
                )
            )
        return pa.concat_tables(tables)


@dataclass(frozen=True)
class _CountingContext:
    """Settings shared by all tasks and steps. `cells` and `buckets` are powers of two; each cell maps to one bucket."""

    min_count: int
    longest: int
    shards: int
    cells: int
    buckets: int

    def table(self, table_bc: Broadcast) -> np.ndarray:
        """Decompress the hash table. A cell holds the first step after a phrase in it reached the threshold, or 0."""
        return np.frombuffer(
            pa.decompress(table_bc.value, self.cells, "zstd"), np.uint8
        )

    def count(self, shard: DataFrame, step: int, table_bc: Broadcast) -> DataFrame:
        """Count the candidates still in their counting cycle in this step's shard, returning (bucket, size, pack)."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            table, buffer = self.table(table_bc), []
            for batch in _batches(batches):
                for length, occurrences in enumerate(
                    batch.activated(table, self.longest), 1
                ):
                    hashes = occurrences.hashes[
                        occurrences.active_since > step - self.shards
                    ]
                    keys = hashes // self.buckets & (_LONGEST - 1) | _LONGEST * (
                        length == self.longest
                    )
                    buffer.append((hashes & (self.buckets - 1)) << 32 | keys)
                if sum(map(len, buffer)) >= OCCURRENCES_AT_ONCE:
                    yield _count_and_pack(np.concatenate(buffer))
                    buffer = []
            if buffer:
                yield _count_and_pack(np.concatenate(buffer))

        return shard.mapInArrow(count_partition, _PACKED_COUNTS_SCHEMA)

    def add_up(
        self,
        current_df: DataFrame,
        previous_dfs: Iterable[DataFrame],
        table_bc: Broadcast,
    ) -> DataFrame:
        """Aggregate to one row per bucket: this step's packed counts and the `cells` that newly reach the threshold.

        `extends` is true if any newly frequent phrase can be extended. Each cell is reported at most once per run, so
        the number of reported cells is bounded by the table size.
        """

        def merge_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            table = self.table(table_bc)
            for bucket, rows in groupby(
                (row for batch in batches for row in batch.to_pylist()),
                itemgetter("bucket"),
            ):
                old_parts, new_parts = parts_by_freshness = [], [np.zeros(0, np.uint64)]
                for row in rows:
                    parts_by_freshness[row["is_fresh"]].append(
                        _unpack_counters(row["pack"], row["size"])
                    )
                current = _merge_counters(new_parts)
                totals = _merge_counters([current, *old_parts])
                keys = (
                    totals[totals & _COUNT_MASK >= min(self.min_count, _COUNT_MASK)]
                    >> 32
                )
                cells = ((keys * self.buckets + bucket) & (self.cells - 1)).astype(
                    np.int32
                )
                is_new = table[cells] == 0
                updates = {
                    "cells": np.unique(cells[is_new]).tobytes(),
                    "extends": bool(any(keys[is_new] < _LONGEST)),
                }
                counts = {
                    "bucket": bucket,
                    "size": len(current),
                    "pack": _pack_counters(current >> 32, current & _COUNT_MASK),
                }
                yield pa.RecordBatch.from_pylist([counts | updates])

        tagged_dfs = [
            df.select(*current_df.columns, F.lit(df is current_df).alias("is_fresh"))
            for df in (current_df, *previous_dfs)
        ]
        by_bucket = self._by_bucket(union_all(tagged_dfs)).sortWithinPartitions(
            "bucket"
        )
        return staged(
            by_bucket.mapInArrow(
                merge_buckets, f"{_PACKED_COUNTS_SCHEMA}, cells binary, extends boolean"
            )
        )

    def spelt_out(self, texts: DataFrame, table_bc: Broadcast) -> DataFrame:
        """Return the phrases whose exact counts reach the threshold, plus the total word count per language."""

        def extract_phrases(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            table = self.table(table_bc)
            partial_counts = (
                batch.spelt_out(table, self.longest)
                for batch in _batches(batches, SPELLING_BYTES)
            )
            for group in batched(partial_counts, SPELLINGS_AT_ONCE):
                totals = _phrase_totals(group, "hash")
                buckets = totals["hash"].to_numpy().view(np.int64) & (self.buckets - 1)
                totals = totals.drop_columns("hash").take(
                    np.argsort(buckets, kind="stable")
                )
                for bucket, start, size in zip(
                    *np.unique(np.sort(buckets), return_index=True, return_counts=True)
                ):
                    yield pa.record_batch(
                        {
                            "bucket": [bucket],
                            "pack": [_serialise_table(totals.slice(start, size))],
                        }
                    )

        def sum_and_filter(packed: pa.Table) -> pa.Table:
            totals = _phrase_totals(
                pa.ipc.open_stream(pack).read_all()
                for pack in packed["pack"].to_pylist()
            )
            return totals.filter(
                (pc.field("count") >= self.min_count) | (pc.field("words") == 0)
            )

        by_bucket = self._by_bucket(
            texts.mapInArrow(extract_phrases, "bucket bigint, pack binary")
        ).groupBy("bucket")
        return by_bucket.applyInArrow(
            sum_and_filter, "lang string, phrase string, words int, count bigint"
        )

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            self.buckets // BUCKETS_PER_TASK, min(self.buckets, parallelism)
        )
        return df.withColumn("bucket", F.col("bucket").cast("int")).repartitionById(
            n_partitions, "bucket"
        )


def frequent_phrases(
    docs: DataFrame, min_count: int, max_length: int, shards: int = SHARDS
) -> DataFrame:
    """Return (lang, phrase, words, count) for phrases that occur at least `min_count` times in a language.

    Phrases have 1 to `max_length` words and never span `.,;:!?` or a line break. A-Z is lower-cased, and words are
    split on spaces and tabs. Overlapping occurrences and duplicate rows all count. Each language also gets an empty
    phrase row with its total word count. A null `lang` becomes `und`, null text is empty, other columns are ignored.
    """
    if min(min_count, max_length, shards) < 1 or max_length * shards > 255:
        raise ValueError(
            "The count, length and shards must be at least 1, and length times shards at most 255"
        )
    spark = docs.sparkSession
    scratch_path = new_scratch_path(docs.sparkSession, "shards")
    shard_expr = f"int(pmod(xxhash64(doc_id, text), {shards})) AS shard"
    sharded_df = docs.selectExpr(
        "coalesce(string(lang), 'und') AS lang", "text", shard_expr
    )
    sharded_df.write.parquet(scratch_path, partitionBy="shard", compression="zstd")
    texts = (
        spark.read.schema(sharded_df.schema)
        .parquet(scratch_path)
        .withColumn("seed", F.xxhash64("lang"))
    )

    n_bytes = file_bytes(texts)
    n_cells = min(
        max(2 ** (n_bytes // BYTES_PER_CELL).bit_length(), MIN_CELLS), MAX_CELLS
    )
    ctx = _CountingContext(
        min_count,
        max_length,
        shards,
        n_cells,
        min(2 ** (n_bytes // BYTES_PER_BUCKET).bit_length(), n_cells),
    )
    table = np.zeros(n_cells, np.uint8)

    def broadcast_table() -> Broadcast:
        return spark.sparkContext.broadcast(pa.compress(table, "zstd", asbytes=True))

    # A phrase is counted in consecutive steps, so summing the last cycle's counts gives its running total.
    previous_dfs = deque(maxlen=shards - 1)
    step = 0
    end_step = shards
    while step < end_step:
        table_bc = broadcast_table()
        counts_df = ctx.add_up(
            ctx.count(texts.where(F.col("shard") == step % shards), step, table_bc),
            previous_dfs,
            table_bc,
        )
        table_bc.destroy()
        previous_dfs.append(counts_df)
        step += 1
        for new_cells, can_extend in (
            counts_df.where("length(cells) > 0").select("cells", "extends").collect()
        ):
            table[np.frombuffer(new_cells, np.int32)] = step
            if can_extend:
                end_step = min(step + shards, max_length * shards)

    # Every task emits most of the frequent phrases, so coalesce small partitions to amortise that overhead.
    n_partitions = max(
        n_bytes // SPELLING_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return staged(ctx.spelt_out(texts.coalesce(n_partitions), broadcast_table()))


def _batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[_Batch]:
    for batch in batches:
        offset = 0
        for strings in chunks(batch["text"], chunk_bytes):
            yield _Batch(batch.slice(offset, len(strings)))
            offset += len(strings)


def _count_and_pack(occurrences: np.ndarray) -> pa.RecordBatch:
    """Count (bucket, key) pairs and pack the counters of each bucket."""
    pairs, counts = np.unique(occurrences, return_counts=True)
    bucket_starts = np.flatnonzero(run_starts(pairs >> 32))
    packed = map(
        _pack_counters,
        *(
            np.split(column, bucket_starts)[1:]
            for column in (pairs & _COUNT_MASK, counts)
        ),
    )
    columns = {
        "bucket": (pairs[bucket_starts] >> 32).view(np.int64),
        "size": np.diff(bucket_starts, append=len(pairs)),
    }
    return pa.record_batch(columns | {"pack": pa.array(packed, pa.binary())})


def _pack_counters(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode ascending keys and compress them with their counts, byte-shuffled for better compression."""
    values = np.stack(
        [np.diff(keys.astype(np.int64), prepend=0), counts.astype(np.int64)]
    ).astype(np.uint32)
    return pa.compress(
        values.view(np.uint8).reshape(2, len(keys), 4).swapaxes(1, 2).tobytes(),
        "zstd",
        asbytes=True,
    )


def _unpack_counters(pack: bytes, size: int) -> np.ndarray:
    """Decode packed counters into uint64 values with the key in the high 32 bits and the count in the low 32 bits."""
    byte_planes = np.frombuffer(
        pa.decompress(pack, 8 * size, "zstd"), np.uint8
    ).reshape(2, 4, size)
    deltas, counts = np.frombuffer(
        byte_planes.swapaxes(1, 2).tobytes(), np.uint32
    ).reshape(2, size)
    return deltas.cumsum(dtype=np.uint64) << 32 | counts


def _merge_counters(parts: list[np.ndarray]) -> np.ndarray:
    """Sum counters by key, saturating at the maximum 32-bit count."""
    counters = np.sort(np.concatenate(parts))
    starts = np.flatnonzero(run_starts(counters >> 32))
    return counters[starts] >> 32 << 32 | np.minimum(
        np.add.reduceat(counters & _COUNT_MASK, starts), _COUNT_MASK
    )


def _phrase_totals(tables: Iterable[pa.Table], *extra_keys: str) -> pa.Table:
    groups = pa.concat_tables(tables).group_by(
        ["lang", "phrase", "words", *extra_keys], use_threads=False
    )
    return groups.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})


def _serialise_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()
