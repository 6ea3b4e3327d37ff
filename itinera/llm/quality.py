"""Document quality rules, applied as a cascade that short-circuits at the first rule to reject a document.

Rule order affects the cost but not which documents are kept. `plan_cascade` therefore profiles every rule on a sample
and orders them greedily, each time picking the rule with the most rejections per second on the remaining documents.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.llm.arrays import (
    HashSet,
    range_coverage_mask,
    mix64,
    run_starts,
    run_sums,
    window_hashes,
)
from itinera.llm.documents import chunks, sample_texts, with_results
from itinera.llm.texts import NOT_LINE_FEED, NOT_SPACE, Spans, Texts, byte_class
from itinera.operators.blocks import Columns

SAMPLE_SIZE = 2_000
REPEAT_WINDOW = 5
MAX_RULES = 63

_WORD_CHARACTER = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOL = byte_class(rb"[#*$%&|<>]")
_CAPITAL = byte_class(rb"[A-Z]")
_DIGIT = byte_class(rb"[0-9]")


class Measures:
    """The metrics in `MEASURES` for a batch of texts, keyed by name. Each is computed lazily and cached."""

    def __init__(self, strings: pa.Array, precomputed: Columns | None = None):
        self.strings = strings
        self._known = dict(precomputed or {})

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = MEASURES[name](self)
        return self._known[name]

    @cached_property
    def texts(self) -> Texts:
        return Texts(self.strings)

    @cached_property
    def words(self) -> Spans:
        return self.texts.runs(NOT_SPACE)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """The text index and content code of each non-blank line."""
        lines = self.texts.runs(NOT_LINE_FEED)
        non_blank = np.searchsorted(self.words.starts, lines.ends) > np.searchsorted(
            self.words.starts, lines.starts
        )
        return lines.owners[non_blank], lines.codes()[non_blank]

    def only(self, mask: np.ndarray) -> "Measures":
        """Filter the batch by `mask`, preserving the metrics already computed."""
        return Measures(
            self.strings.filter(mask),
            {name: values[mask] for name, values in self._known.items()},
        )


def _duplicate_lines(batch: Measures) -> np.ndarray:
    text_idx, codes = batch.lines
    order = np.lexsort([codes, text_idx])
    return np.bincount(
        text_idx[order][~run_starts(text_idx[order], codes[order])],
        minlength=len(batch.texts),
    )


def _words_in_repeats(batch: Measures) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text. Hash matches are verified word by word."""
    words, codes = batch.words, batch.words.codes()
    hashes = window_hashes(
        mix64(((words.owners << 32) + codes + 1).view(np.uint64)), REPEAT_WINDOW
    )
    sorted_hashes = np.sort(hashes)
    starts, _ = HashSet(sorted_hashes[~run_starts(sorted_hashes)]).find(hashes)
    starts = starts[words.owners[starts] == words.owners[starts + REPEAT_WINDOW - 1]]
    ngrams = np.stack(
        [
            words.owners[starts],
            *(codes[starts + offset] for offset in range(REPEAT_WINDOW)),
        ]
    )
    order = np.lexsort(ngrams)
    group_ids = np.cumsum(run_starts(*ngrams[:, order]))
    repeat_starts = starts[order][np.bincount(group_ids)[group_ids] > 1]
    return run_sums(
        range_coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)),
        words.offsets,
    )


# Words are delimited by ASCII whitespace, and blank lines are ignored.
MEASURES: dict[str, Callable[[Measures], np.ndarray]] = {
    "n_words": lambda batch: batch.words.counts,
    "word_chars": lambda batch: batch.texts.count(_WORD_CHARACTER),
    "n_symbols": lambda batch: batch.texts.count(_SYMBOL),
    "n_capitals": lambda batch: batch.texts.count(_CAPITAL),
    "n_digits": lambda batch: batch.texts.count(_DIGIT),
    "n_lines": lambda batch: np.bincount(batch.lines[0], minlength=len(batch.texts)),
    "n_dup_lines": _duplicate_lines,
    "n_repeat_words": _words_in_repeats,
}


@dataclass(frozen=True)
class Rule:
    """A named predicate that returns a mask of the texts to reject in a batch."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its CPU time per document and its rejection rate on the documents that reach it."""

    rule: Rule
    seconds: float
    selectivity: float


DEFAULT_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 10),
    Rule("repeated_passages", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    Rule(
        "odd_word_length",
        lambda m: (m["word_chars"] < 2 * m["n_words"])
        | (m["word_chars"] > 15 * m["n_words"]),
    ),
    Rule("many_symbols", lambda m: 100 * m["n_symbols"] > 25 * m["n_words"]),
    Rule("mostly_capitals", lambda m: 100 * m["n_capitals"] > 40 * m["word_chars"]),
    Rule("mostly_digits", lambda m: 100 * m["n_digits"] > 50 * m["word_chars"]),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_size: int = SAMPLE_SIZE,
    report: Sequence[str] = (),
) -> list[CascadeStep]:
    """Order the rules by rejections per second on a sample of about `sample_size` documents.

    Metrics in `report` are computed for every document anyway, so they are excluded from rule costs. Rules that reject
    nothing are ordered cheapest first. If the sample is empty, the input order is preserved.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"A cascade holds at most {MAX_RULES} rules")
    profile = _try_rules(sample_texts(docs, sample_size), rules, report).collect()
    n_sampled = max(sum(row.documents for row in profile), 1)
    seconds = [
        sum(row.seconds[i] for row in profile) / n_sampled for i in range(len(rules))
    ]
    pending, steps = list(range(len(rules))), []
    while pending:
        rejection_counts = {
            i: sum(row.documents for row in profile if row.failed >> i & 1)
            for i in pending
        }
        best = max(
            pending,
            key=lambda i: (rejection_counts[i] / max(seconds[i], 1e-12), -seconds[i]),
        )
        n_remaining = sum(row.documents for row in profile)
        steps.append(
            CascadeStep(
                rules[best], seconds[best], rejection_counts[best] / max(n_remaining, 1)
            )
        )
        profile = [row for row in profile if not row.failed >> best & 1]
        pending.remove(best)
    return steps


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Apply `rules` in order, adding the `report` metrics, `kept`, and `rejected_by` (the first failed rule)."""

    def evaluate_rules(strings: pa.Array) -> Columns:
        batch = Measures(strings)
        metrics = {name: batch[name] for name in report}
        remaining = np.arange(len(strings))
        reasons = np.full(len(strings), None)
        for rule in rules:
            if len(remaining) and (rejected := rule.rejects(batch)).any():
                reasons[remaining[rejected]] = rule.name
                remaining, batch = remaining[~rejected], batch.only(~rejected)
        rejected_by = pa.array(reasons, pa.string())
        return {**metrics, "kept": rejected_by.is_null(), "rejected_by": rejected_by}

    added_fields = [
        *(f"{name} bigint" for name in report),
        "kept boolean",
        "rejected_by string",
    ]
    return with_results(docs, evaluate_rules, ", ".join(added_fields))


def check_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_size: int = SAMPLE_SIZE,
    report: Sequence[str] = (),
) -> DataFrame:
    """Plan a cascade on a sample and apply it to all documents, without a shuffle.

    A null or empty text has no words, so the default rules reject it. `kept` is deterministic, but if a document fails
    several rules, `rejected_by` depends on the measured timings.
    """
    return apply_cascade(
        docs,
        [step.rule for step in plan_cascade(docs, rules, sample_size, report)],
        report,
    )


def _try_rules(
    sample_df: DataFrame, rules: Sequence[Rule], report: Sequence[str]
) -> DataFrame:
    """Return one row per bitmask of `failed` rules, with the number of `documents` and their CPU `seconds` per rule."""

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for strings in (chunk for batch in batches for chunk in chunks(batch["text"])):
            measures = Measures(strings)
            precomputed = {name: measures[name] for name in report}
            failed = np.zeros(len(strings), np.int64)
            seconds = np.zeros(len(rules))
            for i, rule in enumerate(rules):
                start_time = time.thread_time()
                rejected = rule.rejects(Measures(strings, precomputed))
                seconds[i] = time.thread_time() - start_time
                failed |= rejected.astype(np.int64) << i
            bitmasks, counts = np.unique(failed, return_counts=True)
            prorated_seconds = pa.array(
                np.outer(counts / len(strings), seconds).tolist(),
                pa.list_(pa.float64()),
            )
            yield pa.record_batch(
                {"failed": bitmasks, "documents": counts, "seconds": prorated_seconds}
            )

    profile_df = sample_df.mapInArrow(
        profile_partition, "failed bigint, documents bigint, seconds array<double>"
    )
    seconds = F.array(*(F.sum(F.col("seconds")[i]) for i in range(len(rules))))
    return profile_df.groupBy("failed").agg(
        F.sum("documents").alias("documents"), seconds.alias("seconds")
    )
