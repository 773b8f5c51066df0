"""CSV readers for launch records: a single exported log, or delivered files with per-file headers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.config import ID_COL
from riskframe.functions.text import equals_ignore_case, strip
from riskframe.operators.cleaning import (
    drop_index_columns,
    is_index_column,
    normalize_column_names,
)
from riskframe.sources import schemas, tables

# Field values that are read as null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "None")

# A field is quoted only if it starts with a quote. Possessive quantifiers prevent backtracking.
_QUOTED_FIELD = r'"((?:[^"]++|"")*+)(?:"|\z)'
_LINE_FIELD = rf"(?:{_QUOTED_FIELD})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_LINE_FIELD}(?:,{_LINE_FIELD})*+"
_FIELD_AFTER_COMMA = rf",((?:{_QUOTED_FIELD})?+[^,]*+)"


def _null_if_missing(value: Column) -> Column:
    return F.when(~value.isin(*MISSING_TOKENS), value)


def read_csv_log(
    spark: SparkSession, path: str, single_line_records: bool = False
) -> DataFrame:
    """Read an exported log: CSV files with a common header and the launch id in a leading index column.

    Invalid bytes become U+FFFD, index columns are dropped and the remaining column names are normalised.
    Quoted fields may contain line breaks, so each file is read by a single task. If none do, set
    ``single_line_records`` to let Spark split large files across tasks.
    """
    tables.require_table(spark, path)
    raw_df = spark.read.options(**tables.CSV_DIALECT).csv(
        str(path), multiLine=not single_line_records
    )
    raw_df = raw_df.toDF(*(name.replace(".", "_") for name in raw_df.columns))
    if (
        raw_df.columns
        and is_index_column(raw_df.columns[0])
        and ID_COL not in raw_df.columns
    ):
        raw_df = raw_df.withColumn(ID_COL, raw_df[0])
    normalized_df = normalize_column_names(drop_index_columns(raw_df))
    tables.require_columns(
        normalized_df, schemas.RAW_LAUNCHES.names, f"The launch log at {path}"
    )
    value_cols = (
        _null_if_missing(F.col(name)).alias(name) for name in schemas.RAW_FIELDS
    )
    return normalized_df.select(
        F.col(ID_COL).try_cast("bigint").alias(ID_COL), *value_cols
    )


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw launch log from Parquet or an exported ``.csv``."""
    log_df = (
        read_csv_log(spark, path)
        if tables.is_csv(path)
        else tables.read_table(spark, path, schemas.RAW_LAUNCHES)
    )
    return tables.repartition_small_scan(log_df, ID_COL)


def _read_landing_folder(reader, folder: str) -> DataFrame:
    """Read one row per CSV file. ``file_id`` is the file name's numeric suffix, falling back to a hash of the name."""
    files = (
        reader.format("binaryFile")
        .schema(schemas.FOLDER_FILES)
        .option("pathGlobFilter", "*.csv")
        .load(str(folder))
    )
    name = F.substring_index("path", "/", -1)
    landed_at = F.expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 MICROSECOND * unix_micros(modificationTime)"
    )
    return files.select(
        F.coalesce(
            F.regexp_extract(name, r"(\d+)\.csv\z", 1).try_cast("bigint"),
            F.xxhash64(name),
        ).alias("file_id"),
        name.alias("file_name"),
        landed_at.alias("landed_at"),
        "content",
    )


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per delivered file from a landing folder or a ``.parquet`` table of files."""
    if tables.is_parquet(path):
        return tables.repartition_small_scan(
            tables.read_table(spark, path, schemas.LAUNCH_FILES), "file_id"
        )
    tables.require_table(spark, path)
    return _read_landing_folder(spark.read, path)


def stream_deliveries(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming equivalent of ``read_deliveries``."""
    if tables.is_parquet(path):
        return tables.read_stream(spark, path, schemas.LAUNCH_FILES, files_per_batch)
    tables.require_table(spark, path)
    return _read_landing_folder(tables.stream_reader(spark, files_per_batch), path)


def _fields(record: Column) -> Column:
    """Split a CSV record into fields without unquoting them."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1
    )


def _unquote(field: Column) -> Column:
    inner = F.replace(
        F.regexp_extract(field, rf"\A{_QUOTED_FIELD}", 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"'),
        F.concat(inner, F.regexp_replace(field, rf"\A{_QUOTED_FIELD}", "")),
    ).otherwise(field)


def parse_deliveries(files_df: DataFrame) -> DataFrame:
    """Parse files into one raw launch row per record, with ``file_id``, ``landed_at`` and ``record_no``.

    Spark's CSV source applies one header to all files and does not number records, so the files are
    parsed with column expressions instead. Missing fields are null and extra fields are ignored.
    """
    text = F.regexp_replace(
        F.make_valid_utf8(F.col("content").cast("string")), "\\A\ufeff", ""
    )
    lines_df = files_df.select(
        "file_id",
        "landed_at",
        F.regexp_extract_all(text, F.lit(_RECORD), 0).alias("lines"),
    )

    def normalize_header(field: Column) -> Column:
        return F.replace(strip(_unquote(field)), F.lit(" "), F.lit("_"))

    def get_field_index(name: str) -> Column:
        return (
            F.array_position(
                F.transform("header", lambda field: equals_ignore_case(field, name)),
                True,
            )
            - 1
        )

    with_header_df = lines_df.withColumn(
        "header", F.transform(_fields(F.get("lines", 0)), normalize_header)
    )
    indexed_df = with_header_df.withColumns(
        {name: get_field_index(name).cast("int") for name in schemas.RAW_FIELDS}
    )
    exploded_df = indexed_df.select(
        "*", F.posexplode_outer("lines").alias("record_no", "record")
    )
    records_df = exploded_df.filter(F.col("record_no") > 0).withColumn(
        "fields", _fields(F.col("record"))
    )
    parsed_df = records_df.withColumns(
        {name: _unquote(F.get("fields", name)) for name in schemas.RAW_FIELDS}
    )
    return parsed_df.select(
        "file_id",
        "landed_at",
        "record_no",
        _unquote(F.get("fields", 0)).try_cast("bigint").alias(ID_COL),
        *(_null_if_missing(F.col(name)).alias(name) for name in schemas.RAW_FIELDS),
    )
