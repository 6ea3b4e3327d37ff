"""Finding passages of evaluation benchmarks in a corpus.

Texts are compared as words: runs of ASCII letters, digits and any other characters beyond ASCII, with A-Z lower-cased.
Every run of `window` words of an item is a pattern, and a shorter item is one pattern. The patterns travel to the
documents, which are searched where they lie.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.llm.arrays import (
    range_coverage_mask,
    offsets_of,
    ranges,
    records,
    run_starts,
)
from itinera.llm.documents import with_lookup, with_results
from itinera.llm.texts import ALPHANUMERIC, Texts
from itinera.llm.wu_manber import PatternTable
from itinera.operators.blocks import Columns, grouped_lists
from itinera.operators.joins import union_all
from itinera.sources.scratch import staged

WINDOW = 13
MIN_PERCENT = 5

# The search tables for this much benchmark text take some 100 MB. More text is searched for in several passes.
BENCHMARK_BYTES_PER_PASS = 2**22

_PASSAGES_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_FINDINGS_SCHEMA = f"n_words bigint, passages {_PASSAGES_TYPE}, item_ids array<string>"
_HIT_WORD_COUNT_SQL = """aggregate(
    passages,
    named_struct('reach', 0L, 'words', 0L),
    (seen, p) -> named_struct(
        'reach', greatest(seen['reach'], p['end_word']),
        'words', seen['words'] + greatest(p['end_word'] - greatest(p['first_word'], seen['reach']), 0L)),
    seen -> seen['words'])"""


class BenchmarkIndex:
    """The distinct windows of some items, in one search table per length, and the items that each stems from."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].combine_chunks()
        words = Texts(items["text"].combine_chunks(), lower=True).runs(ALPHANUMERIC)
        codes = words.codes()
        lengths = np.minimum(words.counts, window)
        examples = np.unique(codes, return_index=True)[1]
        vocabulary = words.contents(examples)
        hashes = words.hashes(examples)
        self.tables: list[tuple[PatternTable, np.ndarray, np.ndarray]] = []
        for length in np.unique(lengths[lengths > 0]):
            chosen = np.flatnonzero(lengths == length)
            starts = ranges(words.offsets[chosen], words.counts[chosen] - length + 1)
            windows = np.lib.stride_tricks.sliding_window_view(codes, length)[starts]
            order = np.lexsort(windows.T)
            firsts = np.flatnonzero(run_starts(*windows[order].T))
            table = PatternTable(windows[order[firsts]], vocabulary, hashes)
            self.tables.append(
                (table, words.owners[starts[order]], np.append(firsts, len(order)))
            )

    def findings(self, strings: pa.Array) -> Columns:
        """For each text, its number of words, its longest runs of words in any window, and the items found."""
        words = Texts(strings, lower=True).runs(ALPHANUMERIC)
        hit = np.zeros(len(words), bool)
        sources = [np.empty(0, np.int64)] * len(strings)
        for table, items, offsets in self.tables:
            starts, patterns = table.search(words)
            hit |= range_coverage_mask(starts, starts + table.length, len(words))
            owners, patterns = np.divmod(
                np.unique((words.owners[starts] << 32) + patterns), 2**32
            )
            firsts = np.flatnonzero(run_starts(owners))
            for owner, found in zip(owners[firsts], np.split(patterns, firsts[1:])):
                named = items[
                    ranges(offsets[found], offsets[found + 1] - offsets[found])
                ]
                sources[owner] = np.union1d(sources[owner], named)
        hits = np.flatnonzero(hit)
        opens = run_starts(hits - np.arange(len(hits)), words.owners[hits])
        firsts = hits[opens]
        lasts = hits[np.roll(opens, -1)]
        owners = words.owners[firsts]
        passages = {
            "first_word": firsts - words.offsets[owners],
            "end_word": lasts + 1 - words.offsets[owners],
            "start": words.texts.code_points(owners, words.starts[firsts]),
            "end": words.texts.code_points(owners, words.ends[lasts]),
        }
        item_offsets = offsets_of(np.array([len(found) for found in sources]))
        return {
            "n_words": words.counts,
            "passages": grouped_lists(owners, records(passages), len(strings)),
            "item_ids": pa.ListArray.from_arrays(
                item_offsets, self.item_ids.take(np.concatenate(sources))
            ),
        }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: int = MIN_PERCENT,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Search all documents for the windows of `benchmark` (item_id, text), and add:

    - `n_words`, and `n_hit`, the number of words that lie in any occurrence of a window;
    - `passages`, which cover just those words, as ranges of words and of characters with exclusive ends;
    - `item_ids`, the items found, as sorted strings;
    - `contaminated`: whether some, and at least `min_percent` percent, of the words are hit.

    A null or empty text or item has no words and matches nothing. A repeated item is listed once; one without an id
    hits words but is not listed. If the benchmark needs several passes, their passages may overlap.
    """
    indexes = _indexes(benchmark, window, bytes_per_pass)
    first = next(indexes)
    key = F.struct("doc_id", F.xxhash64("text").alias("version"))
    later = [
        _stored_findings(docs.select(key.alias("key"), "text"), index)
        for index in indexes
    ]
    if later:
        gathered = (
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("passages", "item_ids")
        )
        docs, earlier = with_lookup(
            docs, key, union_all(later).groupBy("key").agg(*gathered)
        )
    found = with_results(docs, first.findings, _FINDINGS_SCHEMA)
    if later:
        both = {
            name: F.concat(name, F.coalesce(F.col(earlier)[name], F.array()))
            for name in ("passages", "item_ids")
        }
        found = found.withColumns(both).drop(earlier)
    item_ids = F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    found = found.withColumns(
        {"passages": F.sort_array("passages"), "item_ids": item_ids}
    )
    enough = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    return found.withColumn("n_hit", F.expr(_HIT_WORD_COUNT_SQL)).withColumn(
        "contaminated", enough
    )


def _indexes(
    benchmark: DataFrame, window: int, bytes_per_pass: int
) -> Iterator[BenchmarkIndex]:
    """One index after the other, at least one. Items are dealt out by hash once their total size is known."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    passes = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // bytes_per_pass + 1
    for number in range(passes):
        yield BenchmarkIndex(
            items.where(F.pmod(F.xxhash64(*items.columns), passes) == number).toArrow(),
            window,
        )


def _stored_findings(keyed: DataFrame, index: BenchmarkIndex) -> DataFrame:
    found = with_results(keyed, index.findings, _FINDINGS_SCHEMA).where(
        "size(passages) > 0"
    )
    return staged(found.select("key", "passages", "item_ids").distinct())
