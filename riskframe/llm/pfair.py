"""Distributed proportionate-fair scheduling (Baruah et al., 1996), earliest deadline first.

A source gets ``quota`` of every ``sum(quotas)`` slots. Given that weight ``w``, its zero-based *turn* ``j`` is
released at slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each slot is assigned to the
released turn with the earliest deadline, with ties broken by source index.

The slots are split into *segments*. The only state carried between segments is the *backlog*: the sources whose
last released turn is still pending. The first pass schedules each segment with an empty backlog. Turns left pending
then are pending under any backlog, and a backlog can only displace the lowest-priority remaining turns, so the true
backlogs can be derived from that pass. A second pass over each segment reproduces the sequential schedule exactly.
"""

import heapq
import itertools
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.texts import apply_value_udf

SLOTS_PER_SEGMENT = 100_000
# Limit on total entries across all backlogs. Segments grow to stay within it, which does not affect the schedule.
_MAX_BACKLOG_ENTRIES = 2**21
_ASSIGNMENTS_PER_BATCH = 10_000


class SlotAssignment(NamedTuple):
    number: int
    turn: int
    release: int
    deadline: int
    slot: int


def build_slot_table(
    spark: SparkSession,
    quotas: Sequence[int],
    num_slots: int,
    stretch_slots: int = SLOTS_PER_SEGMENT,
) -> DataFrame:
    """Build ``SlotAssignment`` rows for the first ``num_slots`` slots. ``number`` indexes ``quotas``, which must be positive."""
    segment_length = max(
        stretch_slots, _ceil_div(num_slots * len(quotas), _MAX_BACKLOG_ENTRIES)
    )
    starts = range(0, num_slots, segment_length)
    backlogs = _compute_backlogs(spark, quotas, starts)
    row_type = pa.struct(dict.fromkeys(SlotAssignment._fields, pa.int64()))

    def schedule_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for start in itertools.chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            assignments = schedule_segment(
                quotas, start, min(start + segment_length, num_slots), backlogs[start]
            )
            for chunk in itertools.batched(assignments, _ASSIGNMENTS_PER_BATCH):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return _distribute_segments(spark, starts).mapInArrow(
        schedule_partition, ", ".join(f"{name} long" for name in SlotAssignment._fields)
    )


def schedule_segment(
    quotas: Sequence[int], start: int, end: int, backlog: Collection[int] = ()
) -> Iterator[SlotAssignment]:
    """Yield assignments for the slots in ``[start, end)``. Without the true backlog, some slots may be unassigned."""
    period = sum(quotas)

    def make_heap_entry(source_idx: int, turn: int) -> tuple[int, int, int]:
        return turn * period // quotas[source_idx], source_idx, turn

    next_turns = enumerate(_count_released_before(quotas, start))
    release_heap = sorted(
        make_heap_entry(source_idx, turn - (source_idx in backlog))
        for source_idx, turn in next_turns
    )
    ready_heap = []
    for slot in range(start, end):
        while release_heap and release_heap[0][0] <= slot:
            release, source_idx, turn = heapq.heappop(release_heap)
            heapq.heappush(
                ready_heap,
                (
                    _ceil_div((turn + 1) * period, quotas[source_idx]),
                    source_idx,
                    turn,
                    release,
                ),
            )
        if ready_heap:
            deadline, source_idx, turn, release = heapq.heappop(ready_heap)
            heapq.heappush(release_heap, make_heap_entry(source_idx, turn + 1))
            yield SlotAssignment(source_idx, turn, release, deadline, slot)


def find_pending_sources(quotas: Sequence[int], start: int, end: int) -> list[int]:
    """Return the sources still pending at ``end``, assuming an empty backlog at ``start``."""
    scheduled_counts = _count_released_before(quotas, start)
    for assignment in schedule_segment(quotas, start, end):
        scheduled_counts[assignment.number] += 1
    return [
        source_idx
        for source_idx, count in enumerate(_count_released_before(quotas, end))
        if scheduled_counts[source_idx] < count
    ]


def advance_backlog(
    quotas: Sequence[int], start: int, end: int, backlog: set[int], pending: set[int]
) -> set[int]:
    """Compute the backlog at ``end`` from the backlog at ``start`` and the segment's ``find_pending_sources`` result."""
    period = sum(quotas)
    start_counts = _count_released_before(quotas, start)
    end_counts = _count_released_before(quotas, end)
    candidates = backlog.union(
        source_idx
        for source_idx, count in enumerate(end_counts)
        if count > start_counts[source_idx]
    )

    def deadline_key(source_idx: int) -> tuple[int, int]:
        return (
            _ceil_div(end_counts[source_idx] * period, quotas[source_idx]),
            source_idx,
        )

    return pending.union(
        heapq.nlargest(
            sum(end_counts) - end - len(pending), candidates - pending, key=deadline_key
        )
    )


def _compute_backlogs(
    spark: SparkSession, quotas: Sequence[int], starts: range
) -> dict[int, set[int]]:
    pending_column = apply_value_udf(
        lambda start: find_pending_sources(quotas, start, start + starts.step),
        "array<long>",
        "id",
    )
    backlogs = {0: set()}
    for start, pending in sorted(
        _distribute_segments(spark, starts[:-1]).select("id", pending_column).collect()
    ):
        end = start + starts.step
        backlogs[end] = advance_backlog(
            quotas, start, end, backlogs[start], set(pending)
        )
    return backlogs


def _distribute_segments(spark: SparkSession, starts: range) -> DataFrame:
    num_partitions = min(max(len(starts), 1), spark.sparkContext.defaultParallelism)
    return spark.range(starts.start, starts.stop, starts.step, num_partitions)


def _count_released_before(quotas: Sequence[int], slot: int) -> list[int]:
    period = sum(quotas)
    return [_ceil_div(slot * quota, period) for quota in quotas]


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)
