"""Table readers and writers. Paths ending in ``.csv`` are CSV with a header; all others are Parquet."""

import logging
import posixpath
import re
import uuid
from collections.abc import Iterable, Sequence
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from riskframe.sources import storage

log = logging.getLogger(__name__)

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Matches files that are not Spark output: anything except "part-*", "_*" and ".*".
_NON_TABLE_FILES_GLOB = "{[^p_.]*,p[^a]*,pa[^r]*,par[^t]*,part[^-]*}"

# DataFrames known to be plain Parquet scans, which are deterministic and cheap to re-read,
# mapped to their row counts (None until computed).
_staged_row_counts: WeakKeyDictionary[DataFrame, int | None] = WeakKeyDictionary()


def is_csv(path: str) -> bool:
    return str(path).rstrip("/").endswith(".csv")


def is_parquet(path: str) -> bool:
    return str(path).rstrip("/").endswith(".parquet")


def require_columns(frame: DataFrame, names: Iterable[str], description: str) -> None:
    present = set(frame.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(
            f"{description} lacks the required column(s) {', '.join(missing)}"
        )


def require_table(spark: SparkSession, path: str) -> None:
    if not storage.exists(spark, path):
        raise FileNotFoundError(
            f"There is no table at {path}; run the job that writes it first"
        )


def _read_csv(
    spark: SparkSession, path: str, schema: StructType | None, line_sep: str = "\n"
) -> DataFrame:
    # With a null marker that never occurs, an unquoted empty field is null and "" stays empty.
    reader = spark.read.options(
        **CSV_DIALECT, lineSep=line_sep, nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )
    return reader.csv(path, schema)


def _read_csv_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all CSV columns, applying ``schema`` types by name rather than position. Supports LF and CRLF."""
    # Set the line separator explicitly; auto-detection would also rewrite line breaks in quoted fields.
    first_lines = spark.read.text(path, lineSep="\n").take(1)
    line_sep = "\r\n" if first_lines and first_lines[0].value.endswith("\r") else "\n"
    header_schema = _read_csv(spark, path, None, line_sep).schema
    typed_schema = StructType(
        [
            schema[field.name] if field.name in schema.names else field
            for field in header_schema
        ]
    )
    return _read_csv(spark, path, typed_schema, line_sep)


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    _staged_row_counts[df] = None
    return df


def _escape_glob(text: str) -> str:
    return re.sub(r"([\\{}\[\]*?,])", r"\\\1", str(text))


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Read the columns in ``schema`` from the table at ``path``.

    The table must have the ``required`` columns (all by default); other missing columns are read as null.
    """
    df = read_all_columns(spark, path, schema, required)
    return df.to(schema) if is_csv(path) else _read_parquet(spark, str(path), schema)


def read_all_columns(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Read every column of the table at ``path``, using ``schema`` for CSV column types."""
    path = str(path)
    require_table(spark, path)
    if storage.exists(spark, storage.join(path, "_temporary")):
        raise FileNotFoundError(
            f"The table at {path} is unfinished; run the job that writes it again"
        )
    df = (
        _read_csv_by_name(spark, path, schema)
        if is_csv(path)
        else spark.read.parquet(path)
    )
    require_columns(
        df, schema.names if required is None else required, f"The table at {path}"
    )
    return df


def read_first_table(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Return the first table in ``paths`` that can be read with ``schema``."""
    for path in paths:
        try:
            return read_table(spark, path, schema)
        except (FileNotFoundError, ValueError, PySparkException, Py4JJavaError) as exc:
            log.warning("Cannot read %s: %s", path, str(exc).partition("\n")[0])
    raise FileNotFoundError(
        f"There is no readable table at {' or '.join(map(str, paths))}"
    )


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that accepts files of any age; by default Spark skips files over a week late."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder as they arrive, or a single file as one micro-batch."""
    path = str(path)
    require_table(spark, path)
    if storage.is_file(spark, path):
        # The file source only accepts folders and globs, so convert the file name to a glob.
        folder, name = posixpath.split(path)
        path = storage.join(folder, "{" + _escape_glob(name) + "}")
    return stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than a table, since an overwrite would delete it."""
    if storage.is_file(spark, path) or storage.has_glob_match(
        spark, storage.join(_escape_glob(path), _NON_TABLE_FILES_GLOB)
    ):
        raise FileExistsError(
            f"{path} holds something other than a table; choose another output path"
        )


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to ``path``, overwriting any existing table, and return the written table."""
    spark, path = frame.sparkSession, str(path)
    require_replaceable(spark, path)
    if is_csv(path):
        frame.write.mode("overwrite").options(**_CSV_WRITE_OPTIONS).csv(path)
        return _read_csv(spark, path, frame.schema)
    frame.write.mode("overwrite").parquet(path)
    return _read_parquet(spark, path, frame.schema)


def stage(frame: DataFrame, *needed: str) -> DataFrame:
    """Truncate the lineage of ``frame`` by writing it to shared storage, unless it is already materialised.

    The result can be read repeatedly and survives executor loss. If ``needed``
    columns are given, the others may be pruned.
    """
    if frame in _staged_row_counts:
        return frame
    return write_table(
        frame.select(*needed) if needed else frame,
        storage.scratch_path(frame.sparkSession, "stage"),
    )


def staged_row_count(staged_df: DataFrame) -> int:
    """Return the row count of a DataFrame produced by ``stage``, caching the result."""
    if _staged_row_counts[staged_df] is None:
        _staged_row_counts[staged_df] = staged_df.count()
    return _staged_row_counts[staged_df]


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` if there are more than ``limit``."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"{description} has more than the {limit} rows allowed")
    return rows


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with too few partitions to use all cores; return larger scans unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, *keys)
    )
