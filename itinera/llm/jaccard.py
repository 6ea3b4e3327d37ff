"""Exact Jaccard self-join on word shingles, as a blocked product of the document-shingle matrix with its transpose.

1. Documents with identical shingle sets are deduplicated into one row of the matrix.
2. Prefix filtering: shingles are sorted by ascending frequency. Two similar rows must share a good part of their
   prefixes (probes), so the matrix is first multiplied on the probes alone. A short column adds one to the overlap of
   each pair in it, and pairs whose sizes or summed overlaps fall below the size-derived bounds are pruned. A long
   column is never expanded into pairs; the rows that depend on long columns become candidates as a group.
3. Candidate rows are grouped into blocks, each keyed by its leader, the smallest id in a shared column. Every block is
   multiplied in full, in tiles of bounded size. A tile emits each row's link count and local component root, so the
   pairs in a large cluster of near-duplicates are never materialised as DataFrame rows.
4. When only the components are needed, a large block first multiplies adjacent strips. Rows connected by this pass are
   not compared with each other again, so a cluster of near-duplicates takes linear time.

The shingle order affects only performance, not which links are found.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.llm.arrays import offsets_of
from itinera.llm.documents import chunks, with_lookup, with_results
from itinera.llm.shingles import Incidence, shingle_sets
from itinera.operators.blocks import Columns
from itinera.operators.components import connected_components, local_components
from itinera.operators.joins import lookup, sparse_lookup, split_by_keys
from itinera.operators.sizing import estimated_bytes
from itinera.sources.scratch import staged

SHINGLE_WORDS = 5
THRESHOLD = 0.8

SHORT_COLUMN_ROWS = 16

# Approximate row and shingle limits per strip. A tile is the product of two strips of a block.
STRIP_ROWS = 1024
SHINGLES_PER_STRIP = 2**19

# The adjacent-strip pass divides the rows per strip by this factor, which adds no shuffle cost.
NEARBY_NARROWING = 8

# Shingles are counted in up to this many pages of hashed counters.
MAX_PAGES = 64
PAGE_COUNTERS = 2**16

_STRIP_HASH_SQL = "xxhash64(id, leader)"
_TILE_LINKS_SCHEMA = "id bigint, fingerprint binary, root bigint, n_links bigint"


@dataclass(frozen=True)
class _Bounds:
    """Integer size and overlap bounds implied by a Jaccard similarity of at least `part / whole`."""

    part: int
    whole: int

    def smallest_partner(self, size: Column | np.ndarray) -> Column | np.ndarray:
        return _integer_divide(size * self.part + self.whole - 1, self.whole)

    def least_overlap(
        self, size: Column | np.ndarray, other_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        return _integer_divide(
            (size + other_size) * self.part + self.part + self.whole - 1,
            self.part + self.whole,
        )

    def slack(self, size: Column | np.ndarray) -> Column | np.ndarray:
        """Return the probe length beyond the number of shingles a matching set may lack. Non-decreasing in `size`."""
        return _integer_divide(self.smallest_partner(size) + 38, 20)

    def probe_size(self, size: Column | np.ndarray) -> Column | np.ndarray:
        return size - self.smallest_partner(size) + self.slack(size)

    def least_probe_overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap between the probes of two matching sets.

        The probe that ends first in shingle order is contained in the other, except for shingles the other set lacks.
        """
        return self.least_overlap(size, other_size) + F.least(
            self.probe_size(size) - size, self.probe_size(other_size) - other_size
        )


def similarity_groups(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per input row, with only these columns: `doc_id`; `n_shingles`; `component_id`, the smallest id in
    its connected component; and `n_links`, the number of other rows it is linked to. Shingles are compared by 64-bit
    hash. Rows whose text is null or has no words have no links. Rows with a null id have no links and a null component.
    Rows with duplicate ids are compared independently and belong to the same component.

    Counting links in a cluster of distinct near-duplicates takes quadratic time. With `count_links=False`, `n_links` is
    omitted and the same components are found in linear time.
    """
    groups = _similarity_join(
        docs, words, threshold, _all_links if count_links else _connecting_links
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one copy of the document with the smallest id in each `similarity_groups` component, with all its columns.

    All unlinked rows are kept. `docs` is scanned several times, so it should be a materialised table.
    """
    linked = _similarity_join(docs, words, threshold, _connecting_links).where(
        "n_links > 0"
    )
    keep_flags = linked.selectExpr(
        "doc_id AS key", "doc_id = component_id AS stays"
    ).distinct()
    flagged, flag_col = with_lookup(docs, F.col("doc_id").cast("bigint"), keep_flags)
    representatives = flagged.where(F.col(flag_col)["stays"]).dropDuplicates(
        ["doc_id", "text"]
    )
    return flagged.where(F.col(flag_col).isNull()).union(representatives).drop(flag_col)


def _similarity_join(
    docs: DataFrame, words: int, threshold: float, find_links: Callable[..., DataFrame]
) -> DataFrame:
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    bounds = _Bounds(*Fraction(threshold).limit_denominator(10**6).as_integer_ratio())
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    doc_probes = staged(_with_probes(texts, words, bounds).drop("text"))
    dedup_aggs = (
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.any_value("probe").alias("probe"),
    )
    sets = staged(
        doc_probes.where("size > 0 AND id IS NOT NULL")
        .groupBy("fingerprint", "size")
        .agg(*dedup_aggs)
    )
    multiply = partial(_multiply_strips, texts=texts, words=words, bounds=bounds)
    links = find_links(_block_members(sets, bounds), multiply)

    link_counts = links.groupBy("fingerprint").agg(F.sum("n_links").alias("partners"))
    linked = sets.join(link_counts, "fingerprint", "left")
    linked = linked.selectExpr(
        "fingerprint", "id AS first", "copies - 1 + coalesce(partners, 0) AS n_links"
    )
    doc_links = lookup(
        doc_probes.drop("probe"),
        staged(linked.where("n_links > 0")),
        "fingerprint",
        spread="id",
    )
    doc_links = staged(doc_links.drop("fingerprint"))
    components = connected_components(
        doc_links.select("id", "first").union(links.select("id", "root"))
    )
    return doc_links.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    ).selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "coalesce(component, id) AS component_id",
        "IF(id IS NULL, 0, coalesce(n_links, 0)) AS n_links",
    )


def _integer_divide(dividend: Column | np.ndarray, divisor: int) -> Column | np.ndarray:
    return (
        F.call_function("div", dividend, F.lit(divisor))
        if isinstance(dividend, Column)
        else dividend // divisor
    )


def _commonness(texts: DataFrame, words: int) -> np.ndarray:
    """Count all shingles, bucketed by their low hash bits, and return each bucket's frequency rank (at most 8 MB)."""
    n_pages = min(
        2 ** (estimated_bytes(texts) // (128 * PAGE_COUNTERS)).bit_length(), MAX_PAGES
    )

    def compress_page(page: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"page": [page], "counts": [pa.compress(counts, "zstd", asbytes=True)]}
        )

    def decompress_page(counts: bytes) -> np.ndarray:
        return np.frombuffer(pa.decompress(counts, 8 * PAGE_COUNTERS, "zstd"), np.int64)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_pages * PAGE_COUNTERS, np.int64)
        for strings in (chunk for batch in batches for chunk in chunks(batch["text"])):
            np.add.at(
                counts,
                shingle_sets(strings, words).columns.view(np.int64) & (len(counts) - 1),
                1,
            )
        yield from (
            compress_page(page, part)
            for page, part in enumerate(counts.reshape(n_pages, -1))
            if part.any()
        )

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            totals[row["page"]] = totals.get(row["page"], 0) + decompress_page(
                row["counts"]
            )
        yield from (compress_page(page, counts) for page, counts in totals.items())

    schema = "page bigint, counts binary"
    counts = np.zeros((n_pages, PAGE_COUNTERS), np.int64)
    for row in (
        texts.select("text")
        .mapInArrow(count_shingles, schema)
        .repartition("page")
        .mapInArrow(sum_counts, schema)
        .collect()
    ):
        counts[row.page] = decompress_page(row.counts)
    return np.minimum(
        np.searchsorted(np.unique(counts), counts.ravel()), 2**16 - 1
    ).astype(np.uint16)


def _with_probes(texts: DataFrame, words: int, bounds: _Bounds) -> DataFrame:
    """Add the `size`, `fingerprint` and `probe` of each shingle set. Frequency ties are broken by shingle hash."""
    frequency_ranks = _commonness(texts, words)

    def compute_probes(strings: pa.Array) -> Columns:
        sets = shingle_sets(strings, words)
        shingles = sets.columns.view(np.int64)
        lengths = np.minimum(bounds.probe_size(sets.sizes), sets.sizes)
        ranks = frequency_ranks[shingles & (len(frequency_ranks) - 1)]
        rows = zip(sets.offsets.tolist(), sets.offsets[1:].tolist(), lengths.tolist())
        rarest = np.concatenate(
            [
                start + ranks[start:end].argsort(kind="stable")[:n]
                for start, end, n in rows
            ]
        )
        probes = pa.ListArray.from_arrays(offsets_of(lengths), shingles[rarest])
        return {"size": sets.sizes, "fingerprint": sets.fingerprints(), "probe": probes}

    return with_results(
        texts, compute_probes, "size bigint, fingerprint binary, probe array<bigint>"
    )


def _block_members(sets: DataFrame, bounds: _Bounds) -> DataFrame:
    """Return the candidate sets with their blocking keys in `leaders`. Any two linked sets share a block."""
    entries = sets.select("id", "size", F.explode("probe").alias("shingle"))
    columns = entries.groupBy("shingle").agg(
        F.count("*").alias("rows"), F.min("id").alias("leader")
    )
    columns = staged(columns.where("rows > 1"))
    entries = staged(
        lookup(
            split_by_keys(entries, columns, "shingle")[0],
            columns,
            "shingle",
            "id",
            "inner",
        )
    )
    is_short = F.col("rows") <= SHORT_COLUMN_ROWS
    long_column_aggs = F.count("*").alias("in_long"), F.collect_set("leader").alias(
        "leaders"
    )
    long_column_sets = staged(
        entries.where(~is_short).groupBy("id", "size").agg(*long_column_aggs)
    )

    size = F.col("size")
    other_size = F.col("other_size")
    short_entries = entries.where(is_short).drop("rows")
    transposed = short_entries.selectExpr(
        "shingle", "id AS other_id", "size AS other_size"
    )
    is_ordered = F.struct(size, "id") < F.struct(
        other_size.alias("size"), F.col("other_id").alias("id")
    )
    products = short_entries.join(transposed, "shingle").where(
        is_ordered & (size >= bounds.smallest_partner(other_size))
    )
    pairs = products.groupBy("id", "size", "other_id", "other_size")
    pairs = pairs.agg(F.count("*").alias("overlap"), F.min("leader").alias("leader"))
    pairs = pairs.join(long_column_sets.drop("leaders"), ["id", "size"], "left")
    pairs = pairs.where(
        F.expr("overlap + coalesce(in_long, 0)")
        >= bounds.least_probe_overlap(size, other_size)
    )

    # The probes of linked sets overlap by at least the smaller set's slack, possibly entirely within long columns.
    long_column_candidates = long_column_sets.where(
        F.col("in_long") >= bounds.slack(bounds.smallest_partner(size))
    )
    members = pairs.select(F.explode(F.array("id", "other_id")).alias("id"), "leader")
    members = members.union(long_column_candidates.select("id", F.explode("leaders")))
    members = members.groupBy("id").agg(
        F.sort_array(F.collect_set("leader")).alias("leaders")
    )
    return staged(members.join(sets.drop("probe"), "id"))


def _strip_count(predicate: str = "true", narrowing: int = 1) -> Column:
    """Return an aggregate expression for the number of strips needed for a block's rows that match `predicate`."""
    shingles = f"sum(IF({predicate}, least(size, {SHINGLES_PER_STRIP}), 0))"
    return F.expr(
        f"ceil(greatest({narrowing} * count_if({predicate}) / {STRIP_ROWS}, {shingles} / {SHINGLES_PER_STRIP}))"
    )


def _in_blocks(members: DataFrame, narrowing: int = 1) -> DataFrame:
    """Return one row per member and non-singleton block, with the block's `leader` and number of `strips`."""
    memberships = members.withColumn("leader", F.explode("leaders"))
    block_aggs = _strip_count(narrowing=narrowing).alias("strips"), F.count("*").alias(
        "rows"
    )
    blocks = memberships.groupBy("leader").agg(*block_aggs).where("rows > 1")
    return staged(
        lookup(memberships, staged(blocks.drop("rows")), "leader", "id", "inner")
    )


def _all_links(members: DataFrame, multiply: Callable[..., DataFrame]) -> DataFrame:
    return multiply(
        _in_blocks(members), f"pmod({_STRIP_HASH_SQL}, strips)", "0", "strips - 1"
    )


def _connecting_links(
    members: DataFrame, multiply: Callable[..., DataFrame]
) -> DataFrame:
    """Find enough links to preserve the connected components. Links may repeat, so their counts are unreliable."""
    memberships = _in_blocks(members, NEARBY_NARROWING).withColumn(
        "leaders", F.array("leader")
    )
    adjacent_links = multiply(
        memberships,
        f"pmod({_STRIP_HASH_SQL}, strips)",
        "greatest(strip - 1, 0)",
        "least(strip + 1, strips - 1)",
    )
    pending = memberships.where("strips > 2").drop("strips")
    if pending.isEmpty():
        return adjacent_links
    components = connected_components(
        adjacent_links.select("id", "root")
    ).withColumnRenamed("node", "id")
    pending = staged(
        pending.join(components, "id", "left").withColumn(
            "component", F.coalesce("component", "id")
        )
    )
    component_sizes = pending.groupBy("leader", "component").count().groupBy("leader")
    largest = staged(
        component_sizes.agg(
            F.expr("max(struct(count, component)).component AS largest")
        )
    )
    flagged = staged(
        lookup(pending, largest, "leader", "id").withColumn(
            "inside", F.expr("component = largest")
        )
    )
    strips = flagged.groupBy("leader").agg(
        _strip_count("inside").alias("core"), _strip_count("NOT inside").alias("rest")
    )
    flagged = staged(
        lookup(flagged, staged(strips.where("rest > 0")), "leader", "id", "inner")
    )
    strip_sql = f"IF(inside, rest + pmod({_STRIP_HASH_SQL}, core), pmod({_STRIP_HASH_SQL}, rest))"
    return adjacent_links.union(
        multiply(flagged, strip_sql, "0", "rest + IF(inside, 0, core) - 1")
    )


def _multiply_strips(
    places: DataFrame,
    strip: str,
    first: str,
    last: str,
    texts: DataFrame,
    words: int,
    bounds: _Bounds,
) -> DataFrame:
    """Multiply each `strip` by strips `first` to `last` (all SQL expressions). Only members' texts are shuffled."""
    rows = sparse_lookup(texts, places, "id", "inner").withColumn(
        "strip", F.expr(strip)
    )
    rows = rows.withColumn("facing", F.expr(f"explode(sequence({first}, {last}))"))
    tile_key = (
        "leader",
        F.least("strip", "facing").alias("low"),
        F.greatest("strip", "facing").alias("high"),
    )
    rows = rows.select(
        *tile_key, "strip", "id", "text", "fingerprint", "copies", "leaders"
    )
    tiles = rows.groupBy("leader", "low", "high")
    return staged(
        tiles.applyInArrow(
            lambda members: _multiply_tile(members, words, bounds), _TILE_LINKS_SCHEMA
        )
    )


def _multiply_tile(tile: pa.Table, words: int, bounds: _Bounds) -> pa.Table:
    """Return each linked row's link count (weighted by `copies`) and the smallest id in its tile-local component."""
    sets = shingle_sets(tile["text"].combine_chunks(), words)
    ids, copies, strips = (tile[name].to_numpy() for name in ("id", "copies", "strip"))
    leader, low, high = (tile[name][0].as_py() for name in ("leader", "low", "high"))
    # A duplicate id joins to all of its texts. Keep one row per set whose text matches the set's fingerprint.
    fingerprints = tile["fingerprint"].combine_chunks()
    rows = np.flatnonzero(pc.equal(sets.fingerprints(), fingerprints))
    rows = rows[
        np.unique(
            fingerprints.dictionary_encode().indices.to_numpy()[rows], return_index=True
        )[1]
    ]
    left = rows[strips[rows] == low]
    right = rows[strips[rows] == high]

    min_overlap = bounds.least_overlap(sets.sizes[left, None], sets.sizes[right])
    adjacency = sets.take(left).overlaps(sets.take(right)) >= min_overlap
    if low == high:
        adjacency = np.triu(adjacency, 1)
    # A pair may occur in several blocks, so count it only in the block with the smallest leader.
    leaders = tile["leaders"].combine_chunks()
    if (is_earlier := leaders.flatten().to_numpy() < leader).any():
        counts = np.bincount(
            pc.list_parent_indices(leaders).to_numpy()[is_earlier], minlength=len(tile)
        )
        earlier_blocks = Incidence(
            leaders.flatten().to_numpy()[is_earlier], offsets_of(counts)
        )
        adjacency &= earlier_blocks.take(left).overlaps(earlier_blocks.take(right)) == 0

    n_links = np.zeros(len(tile), np.int64)
    roots = ids.copy()
    n_links[left] += adjacency @ copies[right]
    n_links[right] += copies[left] @ adjacency
    left_indices, right_indices = np.nonzero(adjacency)
    nodes, component_ids = local_components(
        ids[left][left_indices], ids[right][right_indices]
    )
    is_linked = np.isin(ids, nodes)
    roots[is_linked] = component_ids[np.searchsorted(nodes, ids[is_linked])]
    return pa.table(
        [ids, fingerprints, roots, n_links], ["id", "fingerprint", "root", "n_links"]
    ).filter(n_links > 0)
