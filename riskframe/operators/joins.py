"""Broadcast and salted joins between a large table and a lookup table of unknown size."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from riskframe.sources.tables import stage

# Maximum uncompressed in-memory size of a broadcast lookup table.
MAX_BROADCAST_BYTES = 64 * 2**20
# Approximate maximum number of rows per salt bucket of a join key.
ROWS_PER_SALT = 1_000_000
_MAX_SALTED_KEYS = 100_000
_SAMPLE_PER_SALT = 100

_SALT = "_salt"
_SALTS = "_salts"
_KEY_HASH = "_key_hash"


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "left",
    found: str | None = None,
) -> DataFrame:
    """Left or inner join ``fact_df`` to ``lookup_df``, which must have one row per join key.

    The lookup is staged and broadcast if it is small enough. Otherwise a shuffle join is used,
    with skewed keys in ``fact_df`` salted by the hash of ``salt_by`` to spread them across tasks.
    ``found`` names an optional boolean column indicating whether each row matched.
    """
    lookup_df = stage(lookup_df)
    flagged_lookup_df = lookup_df.withColumn(found, F.lit(True)) if found else lookup_df
    if fits_broadcast(lookup_df):
        joined_df = fact_df.join(F.broadcast(flagged_lookup_df), list(on), how)
    else:
        joined_df = _salted_join(fact_df, flagged_lookup_df, on, salt_by, how)
    return joined_df.fillna(False, [found]) if found else joined_df


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Stage ``table`` and add a broadcast hint if it is small enough. Intended for joins without key skew."""
    staged_df = stage(table)
    return F.broadcast(staged_df) if fits_broadcast(staged_df) else staged_df


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a staged table's size, summed over its rows, is within the broadcast threshold."""
    return size_in_memory(table) <= MAX_BROADCAST_BYTES


@functools.lru_cache(maxsize=8)
def size_in_memory(table: DataFrame) -> int:
    """Return the uncompressed size of a staged table in bytes."""
    row_size_sql = " + ".join(
        _size_in_bytes_sql(f"`{field.name}`", field.dataType) for field in table.schema
    )
    return table.selectExpr(f"sum({row_size_sql})").first()[0] or 0


def _size_in_bytes_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes in Spark's row format."""
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "8",
                *(
                    _size_in_bytes_sql(f"{value}.`{field.name}`", field.dataType)
                    for field in kind
                ),
            ]
        )
    if isinstance(kind, ArrayType):
        return f"8 + zeroifnull(aggregate({value}, 0L, (size, item) -> size + {_size_in_bytes_sql('item', kind.elementType)}))"
    return (
        f"16L + zeroifnull(octet_length({value}))"
        if isinstance(kind, StringType | BinaryType)
        else "8"
    )


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], salt_by: str, how: str
) -> DataFrame:
    fact_df = stage(fact_df)
    skewed_keys_df = F.broadcast(stage(_estimate_skewed_keys(fact_df, on)))

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined_df = df.withColumn(_KEY_HASH, _key_hash(on)).join(
            skewed_keys_df, _KEY_HASH, "left"
        )
        return joined_df.fillna(1, [_SALTS]).drop(_KEY_HASH)

    salted_df = with_salt_count(fact_df).withColumn(
        _SALT, F.pmod(F.xxhash64(salt_by), _SALTS)
    )
    replicated_df = with_salt_count(lookup_df).withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.col(_SALTS) - 1))
    )
    return (
        salted_df.drop(_SALTS)
        .join(replicated_df.drop(_SALTS).hint("merge"), [*on, _SALT], how)
        .drop(_SALT)
    )


def _key_hash(on: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(key).cast("string") for key in on))


def _estimate_skewed_keys(fact_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Estimate the salt bucket count for each skewed key. Sampling error affects only partition balance."""
    fraction = min(_SAMPLE_PER_SALT / ROWS_PER_SALT, 1.0)
    key_counts_df = (
        fact_df.select(*on)
        .sample(fraction, seed=0)
        .groupBy(_key_hash(on).alias(_KEY_HASH))
        .count()
    )
    salt_counts_df = key_counts_df.select(
        _KEY_HASH, F.ceil(F.col("count") / (fraction * ROWS_PER_SALT)).alias(_SALTS)
    )
    return (
        salt_counts_df.filter(F.col(_SALTS) > 1)
        .orderBy(F.desc(_SALTS))
        .limit(_MAX_SALTED_KEYS)
    )
