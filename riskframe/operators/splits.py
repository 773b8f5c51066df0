"""Time-based train/test splits, stratified calibration folds and expanding-window folds.

Most of these operators expect rows numbered in time order, with the ``position`` and ``row_count``
columns added by ``ordering.with_position`` or ``history.with_history_features``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.config import (
    ID_COL,
    LABEL_COL,
    SEED,
    TEST_FRACTION,
    TIME_COL,
    TIME_ORDER_COLS,
)
from riskframe.functions.columns import integer_divide
from riskframe.operators import ordering

TRAIN, TEST = "train", "test"
FOLDS = 5


def with_split(numbered: DataFrame, test_share: float = TEST_FRACTION) -> DataFrame:
    """Add ``split``: the latest ``test_share`` of the rows are ``test``, the others ``train``."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    train_size = F.floor(F.col("row_count") * (1.0 - test_share))
    return numbered.withColumn(
        "split", F.when(F.col("position") < train_size, TRAIN).otherwise(TEST)
    )


def time_split(
    df: DataFrame,
    order_by: Sequence[str] = TIME_ORDER_COLS,
    group_by: Sequence[str] = (),
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Number the rows of each group in time order and hold out the latest for testing."""
    return with_split(ordering.with_position(df, order_by, group_by), test_share)


def split_materialized(
    table: DataFrame, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Add the same ``split`` as ``time_split`` to a materialized table, without shuffling or copying it.

    Only time and id are sorted, to find the first test launch. Each split is then a filter pushed down to the scan.
    """
    test_keys = time_split(
        table.select(*TIME_ORDER_COLS), test_share=test_share
    ).filter(~is_training())
    cutoff = (
        test_keys.orderBy(*TIME_ORDER_COLS)
        .select(F.col(TIME_COL).cast("string"), ID_COL)
        .first()
    )
    if cutoff is None:
        return table.withColumn("split", F.lit(TRAIN))
    cutoff_time = F.lit(cutoff[TIME_COL]).cast(table.schema[TIME_COL].dataType)
    before_cutoff = (F.col(TIME_COL) < cutoff_time) | (
        (F.col(TIME_COL) == cutoff_time) & (F.col(ID_COL) < cutoff[ID_COL])
    )
    train_df = table.filter(before_cutoff).withColumn("split", F.lit(TRAIN))
    return train_df.union(table.filter(~before_cutoff).withColumn("split", F.lit(TEST)))


def is_training() -> Column:
    return F.col("split") == TRAIN


def with_stratified_fold(
    df: DataFrame,
    num_folds: int = FOLDS,
    label_col: str = LABEL_COL,
    order_by: Sequence[str] = ("position",),
) -> DataFrame:
    """Add ``fold``, assigning rows in time order to unshuffled folds stratified by the binary label.

    Fold sizes match a round-robin assignment of all rows, starting with the class of the earliest row.
    """
    if num_folds < 2:
        raise ValueError(f"There must be at least two folds, not {num_folds}")
    aggregates = {
        "_place": ordering.count_before(label_col),
        "_size": ordering.count_overall(label_col),
        "_class_start": ordering.WindowAggregate(
            F.min, F.struct(*order_by), (label_col,), whole=True
        ),
        "_start": ordering.WindowAggregate(F.min, F.struct(*order_by), whole=True),
        "_rows": ordering.count_overall(),
    }
    class_size = F.col("_size")
    offset = F.when(F.col("_class_start") == F.col("_start"), 0).otherwise(
        F.col("_rows") - class_size
    )

    def cumulative_fold_size(row_count: Column, k: int) -> Column:
        return integer_divide(row_count, num_folds) * k + F.least(
            row_count % num_folds, F.lit(k)
        )

    starts = (
        cumulative_fold_size(offset + class_size, n) - cumulative_fold_size(offset, n)
        for n in range(1, num_folds)
    )
    fold = sum((F.col("_place") >= start).cast("int") for start in starts)
    return (
        ordering.with_running_aggregates(df, order_by, aggregates)
        .withColumn("fold", fold)
        .drop(*aggregates)
    )


def with_expanding_fold(numbered: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add each row's 1-based test ``fold``, and ``train_rows``, the number of rows before that fold.

    The latest rows form ``num_folds`` equal test blocks; both columns are null for earlier rows.
    """
    block_size = F.nullif(integer_divide(F.col("row_count"), num_folds + 1), F.lit(0))
    blocks_from_end = (
        integer_divide(F.col("row_count") - 1 - F.col("position"), block_size) + 1
    )
    in_test_fold = blocks_from_end <= num_folds
    return numbered.withColumns(
        {
            "fold": F.when(in_test_fold, num_folds + 1 - blocks_from_end).cast("int"),
            "train_rows": F.when(
                in_test_fold, F.col("row_count") - blocks_from_end * block_size
            ),
        }
    )


def class_counts(df: DataFrame, label_col: str = LABEL_COL) -> dict[int, int]:
    """Count the rows in classes 0 and 1, omitting empty classes."""
    counts = df.agg(
        *(F.count_if(F.col(label_col) == label) for label in (0, 1))
    ).first()
    return {label: count for label, count in enumerate(counts) if count}


def balanced_weight(counts: dict[int, int], label_col: str = LABEL_COL) -> Column:
    """Return sample weights that have a mean of 1 and give each class the same total weight."""
    weight = F.lit(None).cast("double")
    for label, count in counts.items():
        weight = F.when(
            F.col(label_col) == label, sum(counts.values()) / (len(counts) * count)
        ).otherwise(weight)
    return weight


def stratified_sample(
    df: DataFrame,
    counts: dict[int, int],
    size: int,
    id_col: str = ID_COL,
    label_col: str = LABEL_COL,
    seed: int = SEED,
) -> DataFrame:
    """Deterministically sample ``size`` rows in the proportions of ``class_counts``, with at least one minority row."""
    fraction, (*minority_labels, majority_label) = size / sum(counts.values()), sorted(
        counts, key=counts.get
    )
    minority_quota = sum(
        max(round(counts[label] * fraction), 1) for label in minority_labels
    )
    is_majority = F.col(label_col) == majority_label
    quota = F.when(is_majority, size - minority_quota).otherwise(minority_quota)
    class_size = F.when(is_majority, counts[majority_label]).otherwise(
        min(counts.values())
    )
    hashed = df.withColumn("_lot", F.xxhash64(id_col, F.lit(seed)) / 2.0**64 + 0.5)
    # Rank only rows with a low hash value; the oversampling margin exceeds ten standard deviations.
    candidates = hashed.filter(
        F.col("_lot") < (quota + 10 * F.sqrt(quota) + 100) / class_size
    )
    ranked = ordering.with_running_aggregates(
        candidates, ["_lot", id_col], {"_place": ordering.count_before(label_col)}
    )
    return ranked.filter(F.col("_place") < quota).select(*df.columns)


def sample_n(df: DataFrame, n: int, id_col: str, seed: int = SEED) -> DataFrame:
    """Deterministically sample up to ``n`` rows. Ordered by ``rank``, a smaller sample is a prefix of a larger one."""
    row_hash = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return ordering.top_k(df.withColumn("_draw", row_hash), ["_draw", id_col], n).drop(
        "_draw"
    )
