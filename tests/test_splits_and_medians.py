import random
import statistics

import pytest
from pyspark.sql import functions as F

from riskframe.operators import quantiles, splits
from tests.support import as_tuples, assert_rows_equal, make_df


def build_numbered_rows(spark, row_count: int):
    return spark.range(row_count).select(
        F.col("id").alias("position"), F.lit(row_count).alias("row_count")
    )


@pytest.mark.parametrize(
    ("rows", "share", "training"),
    [(4198, 0.2, 3358), (90, 0.3, 62), (5, 0.2, 4), (1, 0.2, 0)],
)
def test_training_split_size(spark, rows, share, training):
    assert (
        splits.with_split(build_numbered_rows(spark, rows), share)
        .filter(splits.is_training())
        .count()
        == training
    )


@pytest.mark.parametrize(
    "labels", ["0111111011111101111111011", "1101", "111111", "1000000000001"]
)
def test_stratified_folds_match_round_robin_allocation(spark, many_ranges, labels):
    labels = [int(label) for label in labels]
    sorted_labels = sorted(labels, key=lambda label: label != labels[0])
    folds = {
        target: sorted(
            n % 5 for n, label in enumerate(sorted_labels) if label == target
        )
        for target in (0, 1)
    }
    expected = [
        (position, label, folds[label].pop(0)) for position, label in enumerate(labels)
    ]
    df = make_df(spark, enumerate(labels), "position int, mission_success int")
    assert_rows_equal(splits.with_stratified_fold(df), expected)


@pytest.mark.parametrize("rows", [5, 6, 29])
def test_expanding_windows(spark, rows):
    fold_size = rows // 6
    fold_starts = {fold: rows - (6 - fold) * fold_size for fold in range(1, 6)}
    expected = [
        (start + offset, fold, start)
        for fold, start in fold_starts.items()
        for offset in range(fold_size)
    ]
    assert_rows_equal(
        splits.with_expanding_fold(build_numbered_rows(spark, rows))
        .drop("row_count")
        .dropna(),
        expected,
    )


@pytest.mark.parametrize(
    ("labels", "weights"),
    [([1, 0, 1, 1], [2 / 3, 2.0, 2 / 3, 2 / 3]), ([0, 0], [1.0, 1.0])],
)
def test_balanced_weights(spark, labels, weights):
    df = make_df(spark, [(label,) for label in labels], "mission_success int")
    assert_rows_equal(
        df.select("*", splits.balanced_weight(splits.class_counts(df))),
        zip(labels, weights),
    )


def test_smaller_sample_is_prefix_of_larger_sample(spark):
    small_df, large_df = (
        splits.sample_n(spark.range(100, numPartitions=n), 5 * n, "id") for n in (1, 7)
    )
    assert set(as_tuples(small_df)) == {
        row for row in as_tuples(large_df) if row[1] <= 5
    }
    assert splits.sample_n(spark.range(3), 50, "id").count() == 3


@pytest.mark.parametrize("rows", [1, 2, 7, 20_001])
def test_medians_are_exact_after_any_number_of_passes(spark, monkeypatch, rows):
    monkeypatch.setattr(quantiles, "MAX_EXACT_VALUES", 1)
    rng = random.Random(rows)
    columns = {
        "spread": [rng.lognormvariate(0, 5) for _ in range(rows)],
        "gap": [rng.random() + 1000 * (n % 2) if n else None for n in range(rows)],
        "tied": [rng.choice([1.0, 1.0, rng.random() * 2]) for _ in range(rows)],
        "holes": [
            rng.choice([None, float("nan"), float("-inf"), rng.random(), 3.0, 4.0])
            for _ in range(rows)
        ],
        "empty": [None] * rows,
    }
    df = make_df(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    ).repartition(5)
    non_missing = {
        name: [x for x in values if x is not None and x == x]
        for name, values in columns.items()
    }
    expected = {
        name: statistics.median(values) if values else None
        for name, values in non_missing.items()
    }
    assert quantiles.exact_medians(df, list(columns)) == expected
