"""Lloyd iterations for multiple models at once, computing distances only for points whose assignment may change.

For each model, a point stores its label and a margin: a lower bound on how much further away every other centre is
than its own. When the centres move, the triangle inequality bounds how much the margin can shrink (Hamerly, 2010). The
label cannot change while the margin is positive. Labels and margins are cached with the vectors and can be recomputed
from them.
"""

import pickle
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from itinera.operators.blocks import batch_to_block, combine_parts
from itinera.operators.vectors.clustering import Moments, combine_moments
from itinera.operators.vectors.distances import DistanceIndex, paired_distances
from itinera.operators.vectors.points import Points
from itinera.sources.scratch import Steps

PASSES_PER_CHECKPOINT = 8


class AssignmentModel(Protocol):
    """A model that assigns points to `size` clusters and reports the margin of each assignment."""

    size: int

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each vector's label and margin, and the number of distances computed."""

    def margin_losses(self, previous: Self) -> np.ndarray:
        """Return, for each cluster, an upper bound on the decrease in margin since the `previous` model."""


@dataclass(frozen=True)
class Centres:
    """The k-means model, which assigns each point to the nearest centre in `ruler.targets`."""

    ruler: DistanceIndex

    @property
    def size(self) -> int:
        return len(self.ruler.targets)

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        return *self.ruler.nearest_with_margin(vectors), len(vectors) * self.size

    def margin_losses(self, previous: Self) -> np.ndarray:
        """Return each centre's shift plus the largest shift of any other centre."""
        shifts = paired_distances(previous.ruler.targets, self.ruler.targets) * (
            1 + 1e-12
        )
        second_largest, largest = np.sort(np.append(shifts, 0))[-2:]
        return shifts + np.where(shifts == largest, second_largest, largest)


class Labels:
    """Context manager that caches points with their labels and margins. `distances` counts distance computations."""

    def __init__(self, points: Points):
        self._state = points.distinct
        self._total = points.weight
        self._tasks = points.distinct.rdd.getNumPartitions()
        self._models: dict[int, AssignmentModel] = {}
        self._steps = Steps()
        self.passes = self.distances = 0

    def __enter__(self) -> "Labels":
        return self

    def __exit__(self, *_: object) -> None:
        if self.passes:
            self._state.unpersist()
        self._steps.discard()

    def reassign(
        self, models: Mapping[int, AssignmentModel]
    ) -> dict[int, tuple[Moments, float]]:
        """Run one assignment pass and return each model's cluster moments and fraction of rows reassigned."""
        margin_losses = {
            k: model.margin_losses(self._models[k])
            for k, model in models.items()
            if self.passes
        }

        def reassign_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partials, partition_id = [], TaskContext.get().partitionId()
            for block, assignments in _deserialise_batches(batches):
                point_moments = Moments.of_points(block)
                moments = []
                reassigned_counts = []
                distance_count = 0
                for k, model in models.items():
                    previous_labels, margins = assignments.get(k) or (
                        np.full(len(block.id), -1, np.int32),
                        np.zeros(len(block.id)),
                    )
                    labels = previous_labels.copy()
                    margins = margins - (
                        margin_losses[k][previous_labels] if margin_losses else 0
                    )
                    if len(stale_indices := np.flatnonzero(margins <= 0)):
                        labels[stale_indices], margins[stale_indices], num_computed = (
                            model.place(block.vector[stale_indices])
                        )
                        distance_count += num_computed
                    assignments[k] = labels, margins
                    moments.append(
                        point_moments.pooled(labels.astype(np.intp), model.size)
                    )
                    reassigned_counts.append(
                        block.weight.sum(where=labels != previous_labels)
                    )
                partials = [
                    reduce(
                        _merge_partials,
                        partials,
                        (
                            *map(np.concatenate, zip(*moments)),
                            np.array([*reassigned_counts, distance_count]),
                        ),
                    )
                ]
                yield _row(
                    partition_id, (block, {k: assignments[k] for k in models}), False
                )
            yield from (_row(partition_id, summary, True) for summary in partials)

        previous_state = self._state
        input_df = (
            previous_state.where("NOT is_summary") if self.passes else previous_state
        )
        state = input_df.mapInArrow(
            reassign_partition, "part bigint, pack binary, is_summary boolean"
        )
        self.passes += 1
        self._state = (
            state.persist()
            if self.passes % PASSES_PER_CHECKPOINT
            else self._steps.checkpointed(state)
        )
        summaries = self._state.where("is_summary").selectExpr(
            "part", "pack AS summary"
        )
        *moment_arrays, (*reassigned_counts, distance_count) = combine_parts(
            summaries, self._tasks, _merge_partials
        )
        if self.passes > 1:
            previous_state.unpersist()
        self._models, self.distances = dict(models), self.distances + distance_count
        end_offsets = np.cumsum([model.size for model in models.values()])
        return {
            k: (
                Moments(*moment_arrays).pick(slice(end - models[k].size, end)),
                num_reassigned / self._total,
            )
            for k, end, num_reassigned in zip(models, end_offsets, reassigned_counts)
        }


def _deserialise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in filter(len, batches):
        if "pack" in batch.column_names:
            yield from map(pickle.loads, batch["pack"].to_pylist())
        else:
            yield batch_to_block(batch), {}


def _row(part: int, content: tuple, is_summary: bool) -> pa.RecordBatch:
    return pa.record_batch(
        {"part": [part], "pack": [pickle.dumps(content)], "is_summary": [is_summary]}
    )


def _merge_partials(left: tuple, right: tuple) -> tuple:
    return *combine_moments(left[:-1], right[:-1]), left[-1] + right[-1]
