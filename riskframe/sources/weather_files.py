"""JSON weather sources: archive files of daily records and weather API responses."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.config import WEATHER_MEASURES
from riskframe.functions.columns import (
    as_column,
    finite_or_null,
    with_columns_evaluated_once,
)
from riskframe.functions.dates import parse_iso_day
from riskframe.sources import schemas, storage, tables

# API field names for the three measures, in the same order as WEATHER_MEASURES.
RESPONSE_MEASURES = ("windspeed_10m_max", "temperature_2m_max", "precipitation_sum")

_END_MARKER = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_FILE_NAME_PATTERN = r"(?s)\A(.+)_(\d{4})s\.json\z"
_RECORDS_SCHEMA = f"array<struct<date: string, {', '.join(f'{name}: double' for name in WEATHER_MEASURES)}>>"


def chunk_file_name(site_key: Column | str, chunk_start: Column | str) -> Column:
    site = F.replace(site_key, F.lit(" "), F.lit("_"))
    return F.concat(
        site, F.lit("_"), as_column(chunk_start).cast("string"), F.lit("s.json")
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per archive file from a folder of JSON files or a ``.parquet`` table of files."""
    if tables.is_parquet(path):
        return tables.repartition_small_scan(
            tables.read_table(spark, path, schemas.WEATHER_FILES), "file_name"
        )
    tables.require_table(spark, path)
    reader = (
        spark.read.format("binaryFile")
        .schema(schemas.FOLDER_FILES)
        .option("pathGlobFilter", "*.json")
    )
    return reader.load(str(path)).select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("content").cast("string"),
    )


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    return tables.repartition_small_scan(
        tables.read_table(spark, path, schemas.WEATHER_RESPONSES), "response_id"
    )


def parse_file_names(files_df: DataFrame) -> DataFrame:
    """Add ``site_key`` and ``chunk_start`` parsed from the file name; both are null if the pattern does not match."""
    site = F.nullif(F.regexp_extract("file_name", _FILE_NAME_PATTERN, 1), F.lit(""))
    year = F.regexp_extract("file_name", _FILE_NAME_PATTERN, 2).try_cast("int")
    return files_df.withColumns(
        {"site_key": F.replace(site, F.lit("_"), F.lit(" ")), "chunk_start": year}
    )


def _wrap_with_end_marker(json_col: str) -> Column:
    """Wrap JSON text in an array with an end marker to detect trailing content, which Spark's parsers ignore.

    The marker is random, so it is parsed as the second element only if the text is exactly one JSON value.
    """
    return F.concat(F.lit("["), json_col, F.lit(f',[{{"date":"{_END_MARKER}"}}]]'))


def parse_archive(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with parsed ``records``, or null if the file is invalid.

    A valid file matches the chunk file name pattern and contains exactly one complete JSON array of objects.
    """
    pair = F.from_json(
        _wrap_with_end_marker("content"),
        f"array<{_RECORDS_SCHEMA}>",
        _STRICT_JSON_OPTIONS,
    )
    records = F.get("pair", 0)
    is_complete = F.get(F.get("pair", 1), 0)["date"] == _END_MARKER
    is_valid = (
        F.col("site_key").isNotNull()
        & is_complete
        & F.forall(records, lambda record: record.isNotNull())
    )
    parsed_df = parse_file_names(files_df).withColumn("pair", pair)
    return parsed_df.withColumn("records", F.when(is_valid, records)).drop(
        "content", "pair"
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Replace each response's ``body`` with parsed ``records``, or null if the response is invalid.

    A valid response has status 200 and is exactly one complete JSON object whose four daily arrays
    have the same length. A missing array is treated as empty.
    """
    should_parse = (F.col("http_status") == 200) & F.col("body").rlike(r"\A\s*\{")
    pair = F.when(
        should_parse,
        F.try_parse_json(_wrap_with_end_marker("body")).try_cast("array<variant>"),
    )

    def get_daily_array(name: str, element_type: str) -> Column:
        values = F.try_variant_get(
            F.get("pair", 0), f"$.daily.{name}", f"array<{element_type}>"
        )
        return F.coalesce(values, F.array().cast(f"array<{element_type}>"))

    def parse_number(value: Column) -> Column:
        return F.to_json(value).try_cast("double")

    arrays = {"date": get_daily_array("time", "string")}
    for measure, name in zip(WEATHER_MEASURES, RESPONSE_MEASURES):
        arrays[measure] = F.transform(get_daily_array(name, "variant"), parse_number)
    sizes = [F.size(name) for name in arrays]
    is_complete = (
        F.try_variant_get(F.get("pair", 1), "$[0].date", "string") == _END_MARKER
    )
    is_valid = is_complete & (F.least(*sizes) == F.greatest(*sizes))
    parsed_df = responses_df.withColumn("pair", pair).withColumns(arrays)
    return parsed_df.withColumn(
        "records", F.when(is_valid, F.arrays_zip(*arrays))
    ).drop("body", "pair", *arrays)


def explode_daily_records(parsed_df: DataFrame) -> DataFrame:
    """Explode ``records`` into rows with a 1-based ``record_no``, the ``date`` and the measures."""
    # With an inner explode, Spark would push a non-empty filter below the parser and parse the JSON twice.
    rows = parsed_df.select(
        "*", F.posexplode_outer("records").alias("place", "day")
    ).filter(F.col("place").isNotNull())
    return with_columns_evaluated_once(
        rows, {"date": parse_iso_day("day.date")}
    ).select(
        *(name for name in parsed_df.columns if name != "records"),
        (F.col("place") + 1).alias("record_no"),
        "date",
        *(finite_or_null(F.col("day")[name]).alias(name) for name in WEATHER_MEASURES),
    )


def write_chunks(chunks_df: DataFrame, folder: str) -> None:
    """Write each row's ``records`` to ``folder`` under its ``file_name``, without overwriting existing files.

    Executors write staging files that are then renamed, so partial files are never published.
    """
    spark = chunks_df.sparkSession
    staging_folder = storage.join(
        storage.create_temp_folder(spark, folder, "_incoming"), "drafts"
    )
    content = F.to_json("records", {"ignoreNullFields": "false"})
    files_df = tables.stage(
        chunks_df.groupBy("file_name").agg(F.min(content).alias("content"))
    )
    files_df = files_df.withColumn("draft", F.md5("file_name"))
    files_df.select("draft", "content").write.partitionBy("draft").text(
        staging_folder, compression="none"
    )
    for name_hash, file_name in files_df.select("draft", "file_name").toLocalIterator():
        if "/" in file_name:
            raise ValueError(f"{file_name!r} is not a plain file name")
        partition_folder = storage.join(staging_folder, f"draft={name_hash}")
        (part_file,) = storage.list_names(spark, partition_folder)
        storage.rename_if_absent(
            spark,
            storage.join(partition_folder, part_file),
            storage.join(folder, file_name),
        )
