"""Licence detection using the Dice coefficient between sets of word bigrams: 2 |A & B| / (|A| + |B|).

Matching ignores case, punctuation, comment markers, line wrapping and the spelling of "licence". A notice is usually
only part of a document, so every word span that starts and ends with a template bigram is compared, regardless of line
and sentence breaks. Bounds on set size and overlap prune most start positions and templates. The remaining starts are
evaluated in descending order of their overlap upper bound, so one good match eliminates all starts within its span.

Notices for different licences differ by only a few words. A template can therefore list required phrases that identify
its licence and version. A similar span that lacks these phrases is reported as `UNKNOWN`.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.llm.arrays import (
    HashSet,
    as_sets,
    bounded_slices,
    offsets_of,
    run_ids_from_lengths,
    ranges,
    records,
    run_starts,
    window_hashes,
)
from itinera.llm.documents import with_results
from itinera.llm.licence_templates import TEMPLATES
from itinera.llm.texts import ALPHANUMERIC, Texts
from itinera.operators.blocks import Columns, grouped_lists

MIN_DICE = 0.8
UNKNOWN = "unknown"

# Templates are shipped to every task. This limit is several times the size of all licences on the SPDX list.
MAX_TEMPLATE_CHARACTERS = 2**25
POSTINGS_AT_ONCE = 2**20


class _Bigrams:
    """The normalised words of a batch, and the hash of the bigram starting at each word except the last."""

    def __init__(self, strings: pa.Array):
        cleaned = pc.replace_substring_regex(
            strings, r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]", " "
        )
        self.texts = Texts(
            pc.replace_substring(pc.ascii_lower(cleaned), "licenc", "licens")
        )
        self.words = self.texts.runs(ALPHANUMERIC)
        self.hashes = window_hashes(self.words.hashes(), 2)

    def sets(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct bigrams of each word span, and their offsets."""
        counts = np.maximum(ends - starts - 1, 0)
        return as_sets(self.hashes[ranges(starts, counts)], offsets_of(counts))

    @cached_property
    def recurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of each bigram's previous occurrence (-1 if none) and next occurrence (bigram count if none)."""
        order = np.argsort(self.hashes, kind="stable")
        repeats = np.flatnonzero(~run_starts(self.hashes[order]))
        prev_pos = np.full(len(order), -1)
        next_pos = np.full(len(order), len(order))
        prev_pos[order[repeats]], next_pos[order[repeats - 1]] = (
            order[repeats - 1],
            order[repeats],
        )
        return prev_pos, next_pos


class LicenceIndex:
    """Inverted index from bigrams to templates. Templates and posting lists are sorted by template size."""

    def __init__(self, templates: Iterable[tuple[str, ...]], min_dice: float):
        templates = sorted({tuple(template) for template in templates if all(template)})
        if sum(len(template[1]) for template in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"The templates may hold {MAX_TEMPLATE_CHARACTERS} characters together"
            )
        if not 0 < min_dice <= 1:
            raise ValueError("min_dice must be above 0 and at most 1")
        hashes, text_ids = _bigram_sets([template[1] for template in templates])
        sizes = np.bincount(text_ids, minlength=len(templates))
        order = np.argsort(sizes, kind="stable")
        self.sizes = sizes[order]
        template_ids = np.argsort(order)
        self.licences = pa.array(
            [*(templates[i][0] for i in order), UNKNOWN], pa.string()
        )
        self.known = HashSet(hashes)
        self.postings = np.sort(
            (self.known.find(hashes)[1] << 32) + template_ids[text_ids]
        )

        hashes, phrase_ids = _bigram_sets(
            [phrase for template in templates for phrase in template[2:]]
        )
        hits, bigram_ids = self.known.find(hashes)
        phrase_template_ids = np.repeat(
            template_ids, np.array([len(template) - 2 for template in templates], int)
        )[phrase_ids[hits]]
        self.is_naming = np.isin(
            self.postings, (bigram_ids << 32) + phrase_template_ids
        )
        self.naming_sizes = np.bincount(
            self.postings[self.is_naming] % 2**32, minlength=len(templates)
        )
        self.min_dice = min_dice
        # Minimum ratio of the smaller set to the larger, and of the overlap to either; rounded down for safety.
        self.min_ratio = min_dice / (2 - min_dice) * (1 - 1e-12)

    def matches(self, strings: pa.Array) -> Columns:
        """Return the matches in each text, ordered by position.

        When matches overlap, prefer a known licence, then the match with the most shared bigrams.
        """
        bigrams = _Bigrams(strings)
        starts, ends, template_ids, overlaps, totals = (
            np.array(sorted(self._chosen(bigrams)), np.int64).reshape(-1, 5).T
        )
        words = bigrams.words
        text_ids = bigrams.words.owners[starts]
        matches = {
            "licence": self.licences.take(template_ids),
            "dice": 2 * overlaps / totals,
            "start": bigrams.texts.code_points(text_ids, words.starts[starts]),
            "end": bigrams.texts.code_points(text_ids, words.ends[ends - 1]),
        }
        return {"matches": grouped_lists(text_ids, records(matches), len(strings))}

    def _chosen(self, bigrams: _Bigrams) -> Iterator[tuple[int, ...]]:
        """Search each text's starts best-first in doubling batches, yielding matches once none can outrank them."""
        words, (starts, bigram_ids) = bigrams.words, self.known.find(bigrams.hashes)
        ids_by_position = np.full(len(bigrams.hashes), -1)
        covered = np.zeros(len(words), bool)
        ids_by_position[starts] = bigram_ids
        bounds = self._most_shared(words.owners[starts], bigram_ids)
        order = np.lexsort([-bounds, words.owners[starts]])
        starts = starts[order[bounds[order] > 0]]
        bounds = bounds[order[bounds[order] > 0]]
        candidate_heaps, batch_size = defaultdict(list), 1
        while len(starts):
            text_ids = words.owners[starts]
            in_batch = (
                np.arange(len(starts)) - np.searchsorted(text_ids, text_ids)
                < batch_size
            )
            for span in self._passages(bigrams, ids_by_position, starts[in_batch]):
                for match in self._similar(*span).T.tolist():
                    heappush(candidate_heaps[words.owners[span[0, 0]]], match)
            remaining_bounds = np.zeros(len(bigrams.texts), np.int64)
            np.maximum.at(remaining_bounds, text_ids[~in_batch], bounds[~in_batch])
            for text_id, heap in candidate_heaps.items():
                yield from self._take(heap, remaining_bounds[text_id], bigrams, covered)
            pending = ~(in_batch | covered[starts] | covered[starts + 1])
            starts = starts[pending]
            bounds = bounds[pending]
            batch_size = 2 * batch_size
        for heap in candidate_heaps.values():
            yield from self._take(heap, 0, bigrams, covered)

    def _take(
        self,
        heap: list[list[int]],
        remaining_bound: int,
        bigrams: _Bigrams,
        covered: np.ndarray,
    ) -> Iterator[tuple]:
        while heap and (not remaining_bound or heap[0][:2] < [0, -remaining_bound]):
            is_unknown, neg_overlap, total, template_id, start, end = heappop(heap)
            if not covered[start] and not covered[start:end].any():
                # Extend the span over adjacent bigrams it already contains, since they do not change its set.
                text_id = bigrams.words.owners[start]
                span_hashes = bigrams.hashes[start : end - 1]
                text_start, text_end = bigrams.words.offsets[text_id : text_id + 2]
                while (
                    start > text_start
                    and not covered[start - 1]
                    and bigrams.hashes[start - 1] in span_hashes
                ):
                    start -= 1
                while (
                    end < text_end
                    and not covered[end]
                    and bigrams.hashes[end - 1] in span_hashes
                ):
                    end += 1
                covered[start:end] = True
                yield start, end, (
                    len(self.sizes) if is_unknown else template_id
                ), -neg_overlap, total

    def _most_shared(self, text_ids: np.ndarray, bigram_ids: np.ndarray) -> np.ndarray:
        """For each indexed bigram, return the maximum overlap of the rest of its text with any feasible template."""
        is_last, bounds = np.zeros((2, len(bigram_ids)), np.int64)
        is_last[
            len(bigram_ids)
            - 1
            - np.unique(((text_ids << 32) + bigram_ids)[::-1], return_index=True)[1]
        ] = 1
        n_batches = (
            self._posting_lists(bigram_ids, 0, len(self.sizes))[1].sum()
            // POSTINGS_AT_ONCE
            + 1
        )
        step = max(len(self.sizes) // n_batches, 1)
        for start_id in range(0, len(self.sizes), step):
            starts, counts = self._posting_lists(bigram_ids, start_id, start_id + step)
            positions = run_ids_from_lengths(counts)
            template_ids = self.postings[ranges(starts, counts)] % 2**32
            reverse_order = np.argsort(template_ids, kind="stable")[::-1]
            positions = positions[reverse_order]
            template_ids = template_ids[reverse_order]
            is_run_start = run_starts(template_ids, text_ids[positions])
            sums = offsets_of(is_last[positions])
            overlaps = sums[1:] - sums[:-1][is_run_start][is_run_start.cumsum() - 1]
            np.maximum.at(
                bounds,
                positions,
                np.where(
                    overlaps >= self.min_ratio * self.sizes[template_ids], overlaps, 0
                ),
            )
        return bounds

    def _posting_lists(
        self, bigram_ids: np.ndarray, start_id: int, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and length of each bigram's posting list for template ids in [start_id, end_id)."""
        starts, ends = np.searchsorted(
            self.postings, [(bigram_ids << 32) + start_id, (bigram_ids << 32) + end_id]
        )
        return starts, ends - starts

    def _passages(
        self, bigrams: _Bigrams, ids_by_position: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield a candidate span for each feasible start: the positions of its distinct indexed bigrams, their ids,
        and the size of the span's bigram set up to each position.

        A span ends before its first bigram repeats, because the next start would then produce the same set.
        """
        words, (prev_pos, next_pos) = bigrams.words, bigrams.recurrences
        max_lengths = (
            np.minimum(next_pos[starts], words.offsets[words.owners[starts] + 1] - 1)
            - starts
        )
        min_size = self.min_ratio * self.sizes[0]
        max_size = int(self.sizes[-1] / self.min_ratio)

        def scan(
            starts: np.ndarray, max_lengths: np.ndarray, lookahead: int
        ) -> Iterator[np.ndarray]:
            for batch in bounded_slices(
                np.minimum(max_lengths, lookahead), POSTINGS_AT_ONCE
            ):
                batch_starts = starts[batch]
                lengths = np.minimum(max_lengths[batch], lookahead)
                positions, span_ids, offsets = (
                    ranges(batch_starts, lengths),
                    run_ids_from_lengths(lengths),
                    offsets_of(lengths),
                )
                is_first = prev_pos[positions] < batch_starts[span_ids]
                is_hit = is_first & (ids_by_position[positions] >= 0)
                sizes, hits = (
                    sums[1:] - sums[offsets[span_ids]]
                    for sums in map(offsets_of, (is_first, is_hit))
                )
                feasible = (
                    is_hit
                    & (sizes <= max_size)
                    & (hits >= np.maximum(self.min_ratio * sizes, min_size))
                )
                # Repetitive text may not have reached the maximum set size yet, so rescan with a longer lookahead.
                truncated = (lengths < max_lengths[batch]) & (
                    sizes[offsets[1:] - 1] < max_size
                )
                for i in np.union1d(
                    span_ids[feasible], np.flatnonzero(truncated)
                ).tolist():
                    if truncated[i]:
                        yield from scan(
                            batch_starts[i : i + 1],
                            max_lengths[batch][i : i + 1],
                            4 * lookahead,
                        )
                    else:
                        span = slice(offsets[i], offsets[i + 1])
                        indices = span.start + np.flatnonzero(
                            is_hit[span][: np.flatnonzero(feasible[span])[-1] + 1]
                        )
                        yield np.stack(
                            [
                                positions[indices],
                                ids_by_position[positions[indices]],
                                sizes[indices],
                            ]
                        )

        yield from scan(
            starts[max_lengths > 0], max_lengths[max_lengths > 0], 2 * max_size
        )

    def _similar(
        self, positions: np.ndarray, bigram_ids: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the matches from one start, one per column, with fields that sort best-first: unknown flag, negated
        overlap, sum of set sizes, best template id, start word and end word.

        Spans whose first or last bigram is not in their template are excluded, since a shorter span scores higher.
        """
        end_id = np.searchsorted(self.sizes, len(positions) / self.min_ratio, "right")
        starts, counts = self._posting_lists(bigram_ids, 0, end_id)
        entries = ranges(starts, counts)
        rows = np.arange(len(positions))
        template_ids, columns = np.unique(
            self.postings[entries] % 2**32, return_inverse=True
        )
        if not len(template_ids):
            return np.zeros((6, 0), np.int64)
        in_template, in_phrase = np.zeros((2, len(positions), len(template_ids)), bool)
        (
            in_template[run_ids_from_lengths(counts), columns],
            in_phrase[run_ids_from_lengths(counts), columns],
        ) = (True, self.is_naming[entries])
        overlaps = in_template.cumsum(axis=0)
        totals = sizes[:, None] + self.sizes[template_ids]
        dice = 2 * overlaps / totals
        is_identified = (
            in_phrase.cumsum(axis=0) == self.naming_sizes[template_ids]
        ) & (dice >= self.min_dice)
        best = rows, (dice + is_identified).argmax(axis=1)
        endpoints = np.full(len(positions), positions[0]), positions + 2
        candidates = np.stack(
            [
                ~is_identified[best],
                -overlaps[best],
                totals[best],
                template_ids[best[1]],
                *endpoints,
            ]
        )
        return candidates[
            :,
            (dice[best] >= self.min_dice) & in_template[0, best[1]] & in_template[best],
        ]


def _bigram_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct bigram hashes of each text, and the index of the text each hash belongs to."""
    bigrams = _Bigrams(pa.array(texts, pa.string()))
    hashes, offsets = bigrams.sets(
        bigrams.words.offsets[:-1], bigrams.words.offsets[1:]
    )
    return hashes, run_ids_from_lengths(np.diff(offsets))


def scan_licences(
    docs: DataFrame,
    templates: Iterable[tuple[str, ...]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Match all documents against `templates`, each a tuple of (licence identifier, text, *required_phrases).

    Adds `matches` (licence, dice, start, end), with character offsets and exclusive ends, and `licences`, their sorted
    distinct identifiers. Both are empty for null or empty text. Ties between equally similar templates are broken by
    shorter template, then by identifier. Templates with fewer than two words never match.
    """
    schema = "matches array<struct<licence: string, dice: double, start: bigint, end: bigint>>"
    scanned = with_results(docs, LicenceIndex(templates, min_dice).matches, schema)
    return scanned.withColumn(
        "licences", F.sort_array(F.array_distinct(F.col("matches")["licence"]))
    )
