"""Store a tokenised corpus as raw binary shards, with constant-time document lookup by key.

    shards/00000000.bin   raw little-endian 16- or 32-bit token ids, in ascending doc_id order
    index/00000000.mph    one hash partition of the index: the key count, the pilots of a minimal perfect hash
                          function, and one `INDEX_ENTRY_DTYPE` record per key
    manifest.json         the token id dtype and counts; written last to mark the store as complete

Training jobs can memory-map the shards directly. Locating a document takes three small reads from one index file.
Tasks write to a unique temporary file and then rename it, and retries write identical bytes, so writes tolerate
executor loss. The folder must be accessible to all executors through `pyarrow.fs`.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.functions.literals import long_array
from itinera.llm.arrays import bounded_slices, mix64, offsets_of, run_starts
from itinera.llm.documents import chunks
from itinera.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    bucket_indices,
    find_pilots,
    slot_indices,
)
from itinera.llm.tokens import TextEncoder
from itinera.operators.blocks import with_computed_columns
from itinera.operators.sizing import estimated_bytes
from itinera.sources.scratch import staged

# The fingerprint is a bijective hash of the key, so lookups never return false positives.
# `offset` is the token offset within the shard, and `start` is the token offset within the whole store.
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("shard", "<i4"),
        ("n_tokens", "<u4"),
    ]
)
_KEY_COUNT_DTYPE = np.dtype("<i8")
_LOCATIONS_SCHEMA = "doc_id bigint, shard bigint, offset bigint, n_tokens bigint"

INPUT_BYTES_PER_SHARD = 2**25
KEYS_PER_PARTITION = 2**16
ENCODE_BATCH_BYTES = 2**23
TOKENS_PER_BATCH = 2**20


@dataclass(frozen=True)
class TokenStore:
    """Reader for a fully written token store in `folder`."""

    folder: str
    id_type: str
    end_id: int
    n_documents: int
    n_tokens: int
    n_parts: int

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open a store written by `write_token_store`."""
        with _open_input_file(f"{folder}/manifest.json") as manifest:
            return cls(folder, **json.loads(manifest.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not stored. Does not require a Spark session."""
        entry = self._locate(np.array([doc_id], np.int64))[0]
        if not entry["n_tokens"]:
            return None
        with _open_input_file(_shard_path(self.folder, entry["shard"])) as shard:
            return self._read_ids(shard, int(entry["offset"]), int(entry["n_tokens"]))

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return (doc_id, start, n_tokens, ids) for each row of `keys` whose `doc_id` is in the store.

        `start` is the document's global token offset, and `ids` holds packed little-endian uint32 values.
        """
        lookup_df = _with_parts(
            keys.select(F.col("doc_id").cast("bigint")).dropna(), self.n_parts
        )
        partitioned_df = lookup_df.hint("rebalance", "part").sortWithinPartitions(
            "part"
        )
        locations_df = partitioned_df.mapInArrow(
            self._with_slots, f"{_LOCATIONS_SCHEMA}, start bigint"
        )
        # Sort into shard order before attaching the token ids, while the rows are still cheap to shuffle.
        n_partitions = max(
            self.n_tokens // 2**25, keys.sparkSession.sparkContext.defaultParallelism
        )
        sorted_df = (
            staged(locations_df)
            .repartitionByRange(n_partitions, "start")
            .sortWithinPartitions("start")
        )
        return sorted_df.mapInArrow(
            self._with_ids, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def _locate(self, doc_ids: np.ndarray) -> np.ndarray:
        """Look up the index entry for each key. Missing keys get an entry with `n_tokens` set to 0."""
        hashes = _fingerprints(doc_ids)
        entries = np.zeros(len(doc_ids), INDEX_ENTRY_DTYPE)
        partition_ids = _compute_partition_ids(doc_ids, self.n_parts)
        for partition_id in np.unique(partition_ids):
            with _open_input_file(_index_path(self.folder, partition_id)) as index:
                if n_keys := int(
                    np.frombuffer(
                        index.read_at(_KEY_COUNT_DTYPE.itemsize, 0), _KEY_COUNT_DTYPE
                    )[0]
                ):
                    lookup_hashes = hashes[partition_ids == partition_id]
                    pilots = _read_items(
                        index,
                        _KEY_COUNT_DTYPE.itemsize,
                        PILOT_DTYPE,
                        bucket_indices(lookup_hashes, n_keys),
                    )
                    table_offset = (
                        _KEY_COUNT_DTYPE.itemsize
                        + PILOT_DTYPE.itemsize * bucket_count(n_keys)
                    )
                    entries[partition_ids == partition_id] = _read_items(
                        index,
                        table_offset,
                        INDEX_ENTRY_DTYPE,
                        slot_indices(lookup_hashes, pilots, n_keys),
                    )
        entries["n_tokens"][entries["fingerprint"] != hashes] = 0
        return entries

    def _read_ids(self, shard: pa.NativeFile, offset: int, count: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        return np.frombuffer(
            shard.read_at(count * itemsize, offset * itemsize), self.id_type, count
        )

    def _with_slots(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = self._locate(batch["doc_id"].to_numpy())
            fields = {
                name: entries[name].astype(np.int64)
                for name in ("shard", "offset", "n_tokens", "start")
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **fields}).filter(
                entries["n_tokens"] > 0
            )

    def _with_ids(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(batch["n_tokens"].to_numpy(), TOKENS_PER_BATCH):
                payloads = []
                for shard_id, rows in groupby(
                    batch[chunk].to_pylist(), key=lambda row: row["shard"]
                ):
                    with _open_input_file(_shard_path(self.folder, shard_id)) as shard:
                        id_arrays = (
                            self._read_ids(shard, row["offset"], row["n_tokens"])
                            for row in rows
                        )
                        payloads += [ids.astype("<u4").tobytes() for ids in id_arrays]
                yield batch[chunk].select(
                    ["doc_id", "start", "n_tokens"]
                ).append_column("ids", pa.array(payloads))


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
    keys_per_part: int = KEYS_PER_PARTITION,
) -> TokenStore:
    """Tokenise each text, append `end_id` and write a store to `folder`, which must not already contain one.

    Null or empty text is stored as just `end_id`. Rows with a null `doc_id` are dropped, and rows are deduplicated by
    `doc_id`, keeping the text that sorts first. Other columns are ignored. Empty input produces an empty store.
    """
    filesystem, path = _resolve_file_system(f"{folder}/manifest.json")
    if filesystem.get_file_info(path).type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} holds a token store already")
    spark = docs.sparkSession
    encoder = TextEncoder(tokenizer_path)
    id_type = "<u2" if max(encoder.id_count - 1, end_id) < 2**16 else "<u4"
    valid_df = docs.select(F.col("doc_id").cast("bigint"), "text").where(
        "doc_id IS NOT NULL"
    )
    sorted_df = valid_df.repartitionByRange(
        shards or _estimate_shard_count(docs), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    locations_df = staged(
        sorted_df.mapInArrow(
            lambda batches: _write_shard(batches, folder, encoder, end_id, id_type),
            _LOCATIONS_SCHEMA,
        )
    )

    shard_stats = np.array(
        locations_df.groupBy("shard").agg(F.count("*"), F.sum("n_tokens")).collect(),
        np.int64,
    ).reshape(-1, 3)
    shard_sizes = np.zeros(shard_stats[:, 0].max(initial=0) + 1, np.int64)
    shard_sizes[shard_stats[:, 0]] = shard_stats[:, 2]
    n_documents = int(shard_stats[:, 1].sum())
    store = TokenStore(
        folder,
        id_type,
        end_id,
        n_documents,
        int(shard_sizes.sum()),
        n_documents // keys_per_part + 1,
    )

    entries = locations_df.withColumn(
        "start", F.expr(f"offset + {long_array(offsets_of(shard_sizes))}[shard]")
    )
    entries = _with_parts(entries, store.n_parts).groupBy("part")
    partitions = spark.range(store.n_parts).toDF("part").groupBy("part")
    partitions.cogroup(entries).applyInArrow(
        lambda partition, rows: _write_index(folder, partition, rows), "part bigint"
    ).count()
    with _open_atomic_output(f"{folder}/manifest.json") as manifest:
        manifest.write(
            json.dumps(
                {
                    name: value
                    for name, value in asdict(store).items()
                    if name != "folder"
                }
            ).encode()
        )
    return store


def _estimate_shard_count(docs: DataFrame) -> int:
    """Estimate the shard count from input size, capped by row count as Spark greatly overestimates after a join."""
    n_shards = min(estimated_bytes(docs) // INPUT_BYTES_PER_SHARD, docs.count() // 100)
    return max(n_shards, docs.sparkSession.sparkContext.defaultParallelism)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a sorted partition by `doc_id`, write it as a shard, and yield each document's location."""
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    position = 0
    last_key = None
    with _open_atomic_output(_shard_path(folder, shard_id)) as shard:
        for batch in chain([first_batch], batches):
            keys = batch["doc_id"].to_numpy()
            is_new = run_starts(keys)
            is_new[0], last_key = keys[0] != last_key, keys[-1]
            lengths = [np.empty(0, np.int64)]
            for strings in chunks(
                batch["text"] if is_new.all() else batch["text"].filter(is_new),
                ENCODE_BATCH_BYTES,
            ):
                ids = encoder.encode(strings)
                offsets = ids.offsets.to_numpy()
                shard.write(
                    np.insert(
                        ids.values.to_numpy().astype(id_type), offsets[1:], end_id
                    )
                )
                lengths.append(np.diff(offsets) + 1)
            lengths = np.concatenate(lengths)
            offsets = position + offsets_of(lengths)
            position, shard_ids = offsets[-1], np.full(len(lengths), shard_id)
            yield pa.record_batch(
                {
                    "doc_id": keys[is_new],
                    "shard": shard_ids,
                    "offset": offsets[:-1],
                    "n_tokens": lengths,
                }
            )


def _write_index(folder: str, partition: pa.Table, entries: pa.Table) -> pa.Table:
    hashes = _fingerprints(entries["doc_id"].to_numpy())
    slots = np.zeros(len(entries), INDEX_ENTRY_DTYPE)
    pilots = find_pilots(hashes)
    slot_ids = slot_indices(
        hashes, pilots[bucket_indices(hashes, len(slots))], len(slots)
    )
    for name in INDEX_ENTRY_DTYPE.names:
        slots[name][slot_ids] = (
            hashes if name == "fingerprint" else entries[name].to_numpy()
        )
    with _open_atomic_output(
        _index_path(folder, partition["part"][0].as_py())
    ) as index:
        index.write(
            np.array(len(slots), _KEY_COUNT_DTYPE).tobytes()
            + pilots.tobytes()
            + slots.tobytes()
        )
    return partition


def _fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    return mix64(doc_ids.astype(np.uint64))


def _compute_partition_ids(doc_ids: np.ndarray, n_partitions: int) -> np.ndarray:
    return (_fingerprints(doc_ids) % np.uint64(n_partitions)).view(np.int64)


def _with_parts(df: DataFrame, n_partitions: int) -> DataFrame:
    return with_computed_columns(
        df,
        lambda block: {"part": _compute_partition_ids(block.doc_id, n_partitions)},
        "part bigint",
    )


def _read_items(
    file: pa.NativeFile, offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Read the items at `indices` from the table at byte `offset`, using one range read that covers them all."""
    first = int(indices.min())
    count = int(np.ptp(indices)) + 1
    return np.frombuffer(
        file.read_at(count * dtype.itemsize, offset + first * dtype.itemsize), dtype
    )[indices - first]


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shards/{shard_id:08d}.bin"


def _index_path(folder: str, partition_id: int) -> str:
    return f"{folder}/index/{partition_id:08d}.mph"


def _resolve_file_system(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(address.replace("s3a://", "s3://", 1))


def _open_input_file(address: str) -> pa.NativeFile:
    filesystem, path = _resolve_file_system(address)
    return filesystem.open_input_file(path)


@contextmanager
def _open_atomic_output(address: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to `address` on success."""
    filesystem, path = _resolve_file_system(address)
    parent = path.rpartition("/")[0]
    filesystem.create_dir(parent)
    temp_path = f"{parent}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        yield file
    filesystem.move(temp_path, path)
