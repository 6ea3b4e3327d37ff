"""A distributed basis for `itinera.operators.text.eigen`, partitioned by row into strips of consecutive terms.

To compute a product, each document block receives only the basis rows for the terms it contains and emits one row per
term. A frequent term therefore shuffles one row per block rather than per document. The R factor is computed with
tall-and-skinny QR (TSQR; Demmel et al., 2012): each task factorises its own strips and the results are tree-reduced.
"""

import pickle
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.operators.blocks import as_lists, tree_aggregate
from itinera.operators.text.eigen import Sparse
from itinera.sources.scratch import Steps, checkpointed

STRIP_TERMS, STRIPS_PER_TASK = 2048, 8

# Arrow batches per document block, or 100,000 documents at the default batch size.
BATCHES_PER_BLOCK = 10

_PACKED_SCHEMA = "block bigint, strip bigint, pack binary"


class SpreadBasis:
    """A basis for `sparse_df` (term_indices, weights) over `width` terms, starting as `num_vectors` random vectors."""

    def __init__(self, sparse_df: DataFrame, width: int, num_vectors: int, seed: int):
        spark = sparse_df.sparkSession
        strip_size = STRIP_TERMS
        num_strips = -(-width // strip_size)
        self._size, self._steps = strip_size, Steps()
        self._tasks = max(
            num_strips // STRIPS_PER_TASK,
            min(num_strips, spark.sparkContext.defaultParallelism),
        )

        def pack_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_batches in batched(batches, BATCHES_PER_BLOCK):
                rows, indices, values = Sparse.of(
                    *pa.concat_batches(block_batches).columns
                )
                terms, local_indices = np.unique(indices, return_inverse=True)
                if len(terms):
                    yield from _packs(
                        [
                            (
                                0,
                                0,
                                (
                                    terms,
                                    np.int32(rows),
                                    np.int32(local_indices),
                                    values,
                                ),
                            )
                        ]
                    ).to_batches()

        def build_row_requests(block_id: int, _: int, doc_block: tuple) -> list[tuple]:
            strip_ids, offsets = np.unique(
                doc_block[0] // strip_size, return_index=True
            )
            return [
                (block_id, *request)
                for request in zip(
                    strip_ids, np.split(doc_block[0] % strip_size, offsets[1:])
                )
            ]

        def init_random_strip(_: int, strip_id: int, __: None) -> list[tuple]:
            shape = min(strip_size, width - strip_id * strip_size), num_vectors
            return [
                (
                    0,
                    strip_id,
                    np.random.default_rng([seed, strip_id]).standard_normal(shape),
                )
            ]

        blocks_df = sparse_df.mapInArrow(pack_documents, _PACKED_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
        self._documents = checkpointed(blocks_df)
        self._needs = checkpointed(
            _flat_map_blocks(self._documents, build_row_requests)
        )
        strip_ids_df = spark.range(0, num_strips, 1, self._tasks).selectExpr(
            "0L AS block", "id AS strip"
        )
        initial_df = _flat_map_blocks(
            strip_ids_df.withColumn("pack", F.lit(pickle.dumps(None))),
            init_random_strip,
        )
        self._strips = self._with_image(initial_df, initial_df, num_vectors)

    def triangle(self) -> np.ndarray:
        def compute_r_factor(*matrices: np.ndarray) -> tuple[np.ndarray]:
            return (np.linalg.qr(np.vstack(matrices), "r"),)

        return tree_aggregate(
            self._strips,
            lambda batch: compute_r_factor(*_deserialise_blocks(batch)),
            lambda a, b: compute_r_factor(*a, *b),
        )[0]

    def advance(self, kept: np.ndarray, residual_coeffs: np.ndarray) -> None:
        def update_strip(_: int, strip_id: int, strip: np.ndarray) -> list[tuple]:
            directions, image = np.hsplit(strip, 2)
            return [
                (
                    0,
                    strip_id,
                    np.hstack(
                        [directions @ kept, strip @ residual_coeffs, image @ kept]
                    ),
                )
            ]

        residuals_df = _flat_map_blocks(
            self._strips,
            lambda _, strip_id, strip: [(0, strip_id, strip @ residual_coeffs)],
        )
        self._strips = self._with_image(
            _flat_map_blocks(self._strips, update_strip),
            residuals_df,
            residual_coeffs.shape[1],
        )

    def mixed(self, coeffs: np.ndarray) -> DataFrame:
        """Multiply the basis by `coeffs` and return one (term_index, loadings) row per term."""
        strip_size = self._size

        def compute_loadings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for strip_id, strip in zip(
                    batch["strip"].to_pylist(), _deserialise_blocks(batch)
                ):
                    loadings = as_lists(strip[:, : len(coeffs)] @ coeffs)
                    yield pa.record_batch(
                        {
                            "term_index": strip_id * strip_size + np.arange(len(strip)),
                            "loadings": loadings,
                        }
                    )

        return self._strips.mapInArrow(
            compute_loadings, "term_index bigint, loadings array<double>"
        )

    def _with_image(
        self, strips_df: DataFrame, directions_df: DataFrame, num_vectors: int
    ) -> DataFrame:
        """Multiply X^T X by the `num_vectors` vectors in `directions_df` and append these columns to `strips_df`."""
        strip_size = self._size

        def select_requested_rows(strip: pa.Table, requests: pa.Table) -> pa.Table:
            [rows], keys = _deserialise_blocks(strip), zip(
                requests["block"].to_pylist(), requests["strip"].to_pylist()
            )
            return _packs(
                [
                    (*key, rows[indices])
                    for key, indices in zip(keys, _deserialise_blocks(requests))
                ]
            )

        def multiply_block(doc_block: pa.Table, basis_rows: pa.Table) -> pa.Table:
            [(terms, *entries)], block_id = (
                _deserialise_blocks(doc_block),
                doc_block["block"][0].as_py(),
            )
            product = Sparse(*entries).gram_times(
                np.vstack(_deserialise_blocks(basis_rows.sort_by("strip")))
            )
            strip_ids, offsets = np.unique(terms // strip_size, return_index=True)
            partials = zip(
                np.split(terms % strip_size, offsets[1:]),
                np.split(product, offsets[1:]),
            )
            return _packs(
                [
                    (block_id, strip_id, partial)
                    for strip_id, partial in zip(strip_ids, partials)
                ]
            )

        def sum_partial_products(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(batch["strip"].to_pylist(), _deserialise_blocks(batch))
            )
            for strip_id, group in groupby(rows, itemgetter(0)):
                strip = next(group)[1]
                image = np.zeros((len(strip), num_vectors))
                for _, (indices, partial) in group:
                    image[indices] += partial
                yield from _packs(
                    [(0, strip_id, np.hstack([strip, image]))]
                ).to_batches()

        basis_rows_df = (
            directions_df.groupBy("strip")
            .cogroup(self._needs.groupBy("strip"))
            .applyInArrow(select_requested_rows, _PACKED_SCHEMA)
        )
        products_df = (
            self._documents.groupBy("block")
            .cogroup(basis_rows_df.groupBy("block"))
            .applyInArrow(multiply_block, _PACKED_SCHEMA)
        )
        combined_df = strips_df.withColumn("block", F.lit(-1)).union(products_df)
        sorted_df = combined_df.repartitionById(
            self._tasks, F.col("strip").cast("int")
        ).sortWithinPartitions("strip", "block")
        return self._steps.checkpointed(
            sorted_df.mapInArrow(sum_partial_products, _PACKED_SCHEMA)
        )


def _flat_map_blocks(
    blocks_df: DataFrame, func: Callable[..., list[tuple]]
) -> DataFrame:
    """Apply `func` to each (block, strip, payload) row and flatten the results."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(
                batch["block"].to_pylist(),
                batch["strip"].to_pylist(),
                _deserialise_blocks(batch),
            ):
                yield from _packs(func(*row)).to_batches()

    return blocks_df.mapInArrow(map_batches, _PACKED_SCHEMA)


def _packs(rows: list[tuple]) -> pa.Table:
    block_ids, strip_ids, payloads = zip(*rows)
    return pa.table(
        {
            "block": np.int64(block_ids),
            "strip": np.int64(strip_ids),
            "pack": list(map(pickle.dumps, payloads)),
        }
    )


def _deserialise_blocks(blocks: pa.Table | pa.RecordBatch) -> list:
    return [pickle.loads(payload.as_buffer()) for payload in blocks["pack"]]
