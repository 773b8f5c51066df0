"""Interleave sources in target proportions using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks, and the mix is a sequence of *slots* holding one block each.
``pfair`` derives each block's release time and deadline from its source's weight ``w``, and assigns slots
earliest deadline first. After any ``t`` slots, a source's slot count differs from ``w * t`` by less than one.

With integer weights, the schedule repeats with a period equal to their sum. Only one period is computed, capped
at the total block count. Blocks look up their slots with a join, so no step iterates over the corpus sequentially.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import integer_divide
from riskframe.llm.pfair import build_slot_table
from riskframe.operators import ordering
from riskframe.operators.joins import broadcast_if_small, lookup_join
from riskframe.sources.tables import collect_at_most, stage

BLOCK_SIZE = 16
MAX_SOURCES = 100_000

Weights = Mapping[str | None, float | Fraction]


def schedule_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    size: str | None = None,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document with its position in the mix.

    The columns are ``doc_id``, ``source``, ``target_weight``, the document's ``offset`` in its shuffled
    source, its ``block``, that block's ``release``, ``deadline`` and ``slot``, and ``selected``. The mix
    ends at the first slot whose source is exhausted; later documents are not ``selected``. If the period
    exceeds the total block count, blocks beyond the computed slots have a null release, deadline and slot.

    ``weights`` need not sum to 1, are never rounded, and default to ``capped_weights``. Sources without a
    weight get no slots, and weights without documents are ignored. Null is a valid source, and deadline ties
    are broken by source sort order. Rows are deduplicated by source and id, including null ids.
    Empty input returns an empty schedule, and more than ``MAX_SOURCES`` sources raises an error.

    A block holds ``block_size`` documents, or that many units (such as tokens) of the ``size`` column.
    With ``size``, a document belongs to the block in which it starts, and null or negative sizes count as 0.
    A source's last block may be partial.
    """
    if block_size < 1:
        raise ValueError("A block cannot be empty")
    doc_blocks = _assign_blocks(docs, doc_id, source, size, block_size, seed)
    block_counts_df = doc_blocks.groupBy("source").agg(F.max("block") + 1)
    block_counts = dict(
        collect_at_most(block_counts_df, MAX_SOURCES, "The list of sources")
    )
    target_weights = capped_weights(block_counts) if weights is None else weights
    sorted_sources = sorted(block_counts, key=lambda name: (name is not None, name))
    quotas = compute_integer_quotas(
        {name: target_weights.get(name, 0) for name in sorted_sources}
    )
    num_slots = min(sum(quotas.values()), sum(block_counts.values()))
    slot_table = stage(
        build_slot_table(docs.sparkSession, list(quotas.values()), num_slots)
    )
    sources = _build_source_table(docs.sparkSession, quotas, block_counts)

    def with_slot_times(df: DataFrame) -> DataFrame:
        block, cycle = F.col("block"), F.col("cycle")
        joined = lookup_join(
            df.withColumn("turn", block % cycle),
            slot_table,
            ["number", "turn"],
            "block",
        )
        period_start = integer_divide(block, cycle) * num_slots
        return joined.withColumns(
            {
                name: period_start + F.col(name)
                for name in ("release", "deadline", "slot")
            }
        )

    first_missing_blocks = with_slot_times(sources.withColumnRenamed("blocks", "block"))
    end_slot = first_missing_blocks.agg(
        F.coalesce(F.min("slot"), F.lit(num_slots))
    ).first()[0]
    return with_slot_times(
        doc_blocks.join(
            F.broadcast(sources), doc_blocks.source.eqNullSafe(sources.name), "left"
        )
    ).select(
        "doc_id",
        "source",
        F.zeroifnull("target_weight").alias("target_weight"),
        "offset",
        "block",
        "release",
        "deadline",
        "slot",
        F.coalesce(F.col("slot") < end_slot, F.lit(False)).alias("selected"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    **kwargs,
) -> DataFrame:
    """Return the rows selected by ``schedule_sources``, ordered by the added ``slot`` and ``offset`` columns.

    These two columns replace any existing columns of the same name. Duplicate rows are kept and are adjacent.
    """
    schedule = schedule_sources(docs, weights, doc_id=doc_id, source=source, **kwargs)
    positions = broadcast_if_small(
        schedule.filter("selected").select("doc_id", "source", "slot", "offset")
    )
    join_condition = docs[doc_id].eqNullSafe(positions.doc_id) & docs[source].cast(
        "string"
    ).eqNullSafe(positions.source)
    doc_columns = [
        docs[i]
        for i, name in enumerate(docs.columns)
        if name.lower() not in ("slot", "offset")
    ]
    return (
        docs.join(positions, join_condition)
        .select(*doc_columns, positions.slot, positions["offset"])
        .orderBy("slot", "offset")
    )


def capped_weights(
    sizes: Mapping[str | None, int], cap: float = 2.0
) -> dict[str | None, int]:
    """Return weights proportional to source size, capped at ``cap`` times the mean size."""
    max_weight = math.ceil(cap * sum(sizes.values()) / max(len(sizes), 1))
    return {name: min(size, max_weight) for name, size in sizes.items()}


def compute_integer_quotas(weights: Weights) -> dict[str | None, int]:
    """Return each source's slots per period: the smallest integers proportional to the weights, omitting zeros."""
    if any(not 0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights are finite and not negative")
    exact_weights = {
        name: Fraction(str(weight)) for name, weight in weights.items() if weight
    }
    total_weight = sum(exact_weights.values())
    shares = {name: weight / total_weight for name, weight in exact_weights.items()}
    period = math.lcm(*(share.denominator for share in shares.values()))
    return {name: int(share * period) for name, share in shares.items()}


def _assign_blocks(
    docs: DataFrame,
    doc_id: str,
    source: str,
    size: str | None,
    block_size: int,
    seed: int,
) -> DataFrame:
    """Assign each document an ``offset`` and ``block``. Offsets for a large source are computed across many tasks."""
    units = F.greatest(F.col(size), F.lit(0)) if size else F.lit(1)
    doc_sizes = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(source).cast("string").alias("source"),
        units.cast("long").alias("units"),
    )
    deduplicated = doc_sizes.groupBy("source", "doc_id").agg(
        F.max("units").alias("units")
    )
    with_sort_key = deduplicated.withColumn("lot", F.xxhash64("doc_id", F.lit(seed)))
    with_offsets = ordering.with_running_aggregates(
        with_sort_key,
        ["lot", "doc_id"],
        {"offset": ordering.sum_before("units", "source")},
    )
    block = integer_divide(F.col("offset"), block_size)
    return stage(
        with_offsets.select("doc_id", "source", "offset", block.alias("block"))
    )


def _build_source_table(
    spark: SparkSession,
    quotas: Mapping[str | None, int],
    block_counts: Mapping[str | None, int],
) -> DataFrame:
    """Build one row per weighted source. Its schedule repeats every ``cycle`` blocks, or never if no period completes."""
    period = sum(quotas.values())
    total_blocks = sum(block_counts.values())
    rows = [
        (
            name,
            quota / period,
            source_idx,
            block_counts[name],
            quota if period <= total_blocks else total_blocks + 1,
        )
        for source_idx, (name, quota) in enumerate(quotas.items())
    ]
    int_fields = dict.fromkeys(("number", "blocks", "cycle"), pa.int64())
    row_type = pa.struct(
        {"name": pa.string(), "target_weight": pa.float64(), **int_fields}
    )
    return spark.createDataFrame(pa.Table.from_struct_array(pa.array(rows, row_type)))
