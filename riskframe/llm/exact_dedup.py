"""Exact deduplication that handles heavy hitters separately. Only DataFrame functions are used.

Texts are compared by SHA-256 digest without normalisation; null is treated as an empty string.
Among duplicates, the row with the largest id is kept, and null ids rank last.

A Misra-Gries summary finds candidate heavy hitters, and an exact count verifies them. The few
heavy hitters are broadcast with the id to keep for each, so their rows are resolved map-side.
Only the remaining digests are shuffled, and none is frequent enough to skew a partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.joins import fits_broadcast
from riskframe.sources.tables import stage, staged_row_count

HEAVY_SHARE = 0.001
DIGEST = "text_sha256"


def find_exact_duplicates(
    docs_df: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    heavy_share: float = HEAVY_SHARE
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs_df``.

    ``keep_id`` is the id to keep among the ``group_size`` rows with the same text. Identical rows are
    all counted, and ``kept`` is true for every row with that id. ``heavy_share``, from 0.0001 to 1,
    is the heavy-hitter frequency threshold; it never changes the result.
    """
    digests_df = stage(docs_df.select(*_id_and_digest(doc_id, text)))
    heavy_hitters_df = F.broadcast(find_heavy_hitters(digests_df, heavy_share))
    infrequent_df = digests_df.join(heavy_hitters_df, DIGEST, "left_anti")
    resolved_df = digests_df.join(heavy_hitters_df, DIGEST).unionByName(
        infrequent_df.join(_find_duplicate_digests(infrequent_df), DIGEST, "left")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return resolved_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        DIGEST,
    )


def drop_exact_duplicates(
    docs_df: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    heavy_share: float = HEAVY_SHARE
) -> DataFrame:
    """Return exactly one unchanged row of ``docs_df`` per distinct text, even when duplicates share an id.

    Duplicates are identified from the digests alone. If their short hashes fit in a broadcast, unique
    rows skip the shuffle. Otherwise all rows except heavy-hitter duplicates are shuffled once.
    """
    digests_df = stage(docs_df.select(*_id_and_digest(doc_id, text)))
    heavy_hitters_df = find_heavy_hitters(digests_df, heavy_share)
    infrequent_df = digests_df.join(F.broadcast(heavy_hitters_df), DIGEST, "left_anti")
    duplicate_hashes_df = stage(
        heavy_hitters_df.union(_find_duplicate_digests(infrequent_df)).select(
            F.xxhash64(DIGEST).alias("short_hash")
        )
    )
    keyed_df = docs_df.select(F.struct("*").alias("row"), *_id_and_digest(doc_id, text))
    if not fits_broadcast(duplicate_hashes_df):
        return _one_per_digest(keyed_df, heavy_hitters_df)
    hash_matches = F.xxhash64(DIGEST) == F.col("short_hash")
    candidates_df, unique_df = (
        keyed_df.join(F.broadcast(duplicate_hashes_df), hash_matches, how)
        for how in ("left_semi", "left_anti")
    )
    return _one_per_digest(candidates_df, heavy_hitters_df).union(
        unique_df.select("row.*")
    )


def find_heavy_hitters(digests_df: DataFrame, support: float) -> DataFrame:
    """Return duplicate digests whose relative frequency exceeds ``support``, with ``keep_id`` and ``group_size``.

    The summary and result have at most ``1 / support`` entries. ``freqItems`` is Spark's mergeable
    Misra-Gries summary; one is built per core, so the merge cost is also independent of table size.
    """
    digests_df = stage(digests_df)
    summary_df = digests_df.coalesce(
        digests_df.sparkSession.sparkContext.defaultParallelism
    ).freqItems([DIGEST], support)
    candidates_df = summary_df.select(F.explode(summary_df.columns[0]).alias(DIGEST))
    counts_df = _find_duplicate_digests(
        digests_df.join(F.broadcast(candidates_df), DIGEST, "left_semi")
    )
    return stage(
        counts_df.filter(F.col("group_size") > support * staged_row_count(digests_df))
    )


def _id_and_digest(doc_id: str, text: str) -> tuple[Column, Column]:
    return F.col(doc_id).alias("doc_id"), F.sha2(
        F.coalesce(F.col(text), F.lit("")), 256
    ).alias(DIGEST)


def _find_duplicate_digests(digests_df: DataFrame) -> DataFrame:
    groups_df = digests_df.groupBy(DIGEST).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return groups_df.filter(F.col("group_size") > 1)


def _one_per_digest(rows: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the fields of the highest-id ``row`` per digest, dropping duplicates of ``winners`` before the shuffle."""
    is_superseded = (rows[DIGEST] == winners[DIGEST]) & ~rows.doc_id.eqNullSafe(
        winners.keep_id
    )
    remaining_df = rows.join(F.broadcast(winners), is_superseded, "left_anti")
    row_number = F.row_number().over(
        Window.partitionBy(DIGEST).orderBy(F.desc_nulls_last("doc_id"))
    )
    return (
        remaining_df.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select("row.*")
    )
