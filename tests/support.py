"""Shared test helpers for building test data, querying DuckDB and comparing results."""

import json
import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect(data_dir: str, **table_overrides: pa.Table) -> duckdb.DuckDBPyConnection:
    """Open DuckDB with a view per Parquet table in ``data_dir``; ``table_overrides`` take precedence by name."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem not in table_overrides:
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    for name, table in table_overrides.items():
        connection.register(name, table)
    return connection


def run_sql(sql: str, data_dir: str, **table_overrides: pa.Table) -> pa.Table:
    with connect(data_dir, **table_overrides) as connection:
        return connection.sql(sql).to_arrow_table()


def as_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = repr([value for value in row if not isinstance(value, float)])
        return non_float_key, [
            float(f"{value:.11e}") for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that ``result`` has exactly the expected rows, ignoring order and comparing floats within ``tolerance``."""
    actual_rows = _sort_rows(as_tuples(result))
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = row == expected_row or (
            len(row) == len(expected_row)
            and all(_values_match(*pair, tolerance) for pair in zip(row, expected_row))
        )
        assert (
            matches
        ), f"got {row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, **table_overrides: pa.Table
) -> None:
    """Assert that ``result`` has the same column names, types and rows as DuckDB returns for ``sql``."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir, **table_overrides)
    actual_columns, expected_columns = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_columns == expected_columns
    ), f"got columns {actual_columns}, expected {expected_columns}"
    assert_rows_equal(actual, as_tuples(expected))


def make_arrow_table(rows: Iterable[tuple | dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are set to null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable[tuple | dict], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def pairwise_auc(scores: Iterable[float], labels: Iterable[int]) -> float | None:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean(np.sign(score_diffs)) + 1) / 2 if score_diffs.size else None


def make_raw_launch(
    launch_id: int,
    date_str: str,
    location: str = "Pad, Base, Land",
    status: str | None = "Success",
) -> dict:
    """Build a raw launch log record for a date formatted like ``Jan 01, 2000``."""
    return {
        "launch_id": launch_id,
        "datum": f"Mon {date_str}",
        "location": location,
        "status_mission": status,
    }


def build_weather_response(wind_by_date: dict[str, object]) -> str:
    """Build a weather API JSON response with the given daily wind speeds and null temperature and precipitation."""
    nulls = [None] * len(wind_by_date)
    daily = {
        "time": list(wind_by_date),
        "windspeed_10m_max": list(wind_by_date.values()),
    }
    return json.dumps(
        {"daily": daily | {"temperature_2m_max": nulls, "precipitation_sum": nulls}}
    )


def write_landing_file(
    landing_dir: Path, file_id: int, mtime: int, *records: str
) -> None:
    """Write ``id,date,status`` records to a landing CSV file with modification time ``mtime`` (epoch seconds)."""
    landing_dir.mkdir(exist_ok=True)
    path = landing_dir / f"launches_{file_id:04d}.csv"
    path.write_text("\n".join([",Datum,Status Mission", *records]))
    os.utime(path, (mtime, mtime))
