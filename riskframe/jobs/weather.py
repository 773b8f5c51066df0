"""Jobs that read and backfill the weather archive and use it to enrich launches."""

import functools

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from riskframe.config import ID_COL, LABEL_COL, TIME_COL, WEATHER_MEASURES
from riskframe.functions.dates import decade
from riskframe.jobs.reporting import collect_records, report
from riskframe.operators import cleaning, weather
from riskframe.operators.lookup import FacilityLookup
from riskframe.session import in_parallel
from riskframe.sources import lookups, schemas, storage, weather_files
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.launch_files import read_raw_log
from riskframe.sources.tables import stage, staged_row_count, write_table

FETCHED_DAYS_SCHEMA = schemas.columns(
    site_key="string",
    date="date",
    **dict.fromkeys(WEATHER_MEASURES, "double"),
    fetched_at="timestamp",
    response_id="bigint",
)
MERGED_DAYS_SCHEMA = schemas.columns(FETCHED_DAYS_SCHEMA, action="string")
_MAX_EXAMPLES = 20


def load_weather(
    spark: SparkSession, weather_archive: str, facilities: str | None
) -> weather.WeatherSource:
    facility_lookup, daily_weather_df = in_parallel(
        spark,
        [
            lambda: FacilityLookup(lookups.facilities(spark, facilities)),
            lambda: stage(
                weather.get_archive_daily_weather(
                    weather_files.read_archive(spark, weather_archive)
                )
            ),
        ],
    )
    return weather.WeatherSource(facility_lookup, daily_weather_df)


def stage_pad_launches(spark: SparkSession, raw_log: str) -> DataFrame:
    """Stage each cleaned launch's time, location and outcome for reuse in pad selection and enrichment."""
    return stage(
        cleaning.clean_launches(read_raw_log(spark, raw_log)),
        ID_COL,
        TIME_COL,
        LABEL_COL,
        "launch_site",
        "location",
    )


def launches_with_weather(
    spark: SparkSession,
    raw_log: str,
    weather_archive: str,
    facilities: str | None,
    top_pads: int = weather.TOP_PADS,
) -> tuple[DataFrame, list[Row]]:
    """Return the launches enriched with launch-day weather, and the matched pads."""
    launches_df, weather_source = in_parallel(
        spark,
        [
            lambda: stage_pad_launches(spark, raw_log),
            lambda: load_weather(spark, weather_archive, facilities),
        ],
    )
    pad_weather = weather_source.for_busiest_pads(launches_df, top_pads)
    return pad_weather.add_to(launches_df), pad_weather.pads


def _write_records(
    parsed_df: DataFrame, id_col: str, output: str, rejects: str
) -> DataFrame:
    """Write the daily records of parsed files or responses; inputs with null ``records`` go to ``rejects``."""
    spark, parsed_df = parsed_df.sparkSession, stage(parsed_df)
    records_df, rejected_df = in_parallel(
        spark,
        [
            lambda: write_table(weather_files.explode_daily_records(parsed_df), output),
            lambda: write_table(
                parsed_df.filter(F.col("records").isNull()).drop("records"), rejects
            ),
        ],
    )
    examples = [row[id_col] for row in rejected_df.orderBy(id_col).take(_MAX_EXAMPLES)]
    report(
        spark,
        output,
        read=staged_row_count(parsed_df),
        rejected=rejected_df.count(),
        rejected_examples=examples,
    )
    return records_df


def scan_weather_archive(
    spark: SparkSession, weather_archive: str, output: str, rejects: str
) -> DataFrame:
    """Write the daily records of the archive's JSON files; unreadable files are listed in ``rejects``."""
    parsed_df = weather_files.parse_archive(
        weather_files.read_archive(spark, weather_archive)
    )
    return _write_records(parsed_df, "file_name", output, rejects)


def flatten_weather(
    spark: SparkSession, responses: str, output: str, rejects: str
) -> DataFrame:
    """Flatten each landed response to one row per day; invalid responses are listed in ``rejects``."""
    parsed_df = weather_files.parse_responses(
        weather_files.read_responses(spark, responses)
    )
    deduplicated_df = parsed_df.select(
        "response_id", "site_key", "records"
    ).dropDuplicates(["response_id"])
    return _write_records(deduplicated_df, "response_id", output, rejects)


def store_weather_days(
    spark: SparkSession, weather_archive: str, responses: str, output: str
) -> DataFrame:
    """Write archived and fetched daily weather by facility and decade, overwriting only the affected partitions.

    Partitions use ``site_hash``, the MD5 of ``site_key``, because not every key is a valid directory name.
    """
    archive_df = weather_files.read_archive(spark, weather_archive)
    responses_df = weather_files.read_responses(spark, responses)
    partition_cols = {"site_hash": F.md5("site_key"), "decade": decade(F.year("date"))}
    daily_weather_df = weather.get_current_daily_weather(
        archive_df, responses_df
    ).withColumns(partition_cols)
    writer = daily_weather_df.hint("rebalance", *partition_cols).write.partitionBy(
        *partition_cols
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        str(output)
    )
    return spark.read.schema(daily_weather_df.schema).parquet(str(output))


def enrich_weather(
    spark: SparkSession,
    raw_log: str,
    weather_archive: str,
    output: str,
    facilities: str | None = None,
    top_pads: int = weather.TOP_PADS,
) -> DataFrame:
    """Write launch-day weather for every launch; values are populated only for the busiest recognised pads."""
    launches_df, pads = launches_with_weather(
        spark, raw_log, weather_archive, facilities, top_pads
    )
    observation = Observation()
    has_weather = F.col("weather_available")
    enriched_df = launches_df.select(ID_COL, "site_key", has_weather, *WEATHER_MEASURES)
    coverage_metrics = [
        F.count_if(has_weather).alias("with_weather"),
        F.avg(has_weather.cast("int")).alias("weather_share"),
    ]
    output_df = write_table(enriched_df.observe(observation, *coverage_metrics), output)
    report(
        spark, output, matched_pads=[pad.asDict() for pad in pads], **observation.get
    )
    return output_df


def weather_backfill(
    spark: SparkSession,
    raw_log: str,
    responses: str,
    archive_folder: str,
    output: str,
    older_archive: str | None = None,
    facilities: str | None = None,
) -> DataFrame:
    """Backfill missing chunks for the busiest pads from landed responses, and write each chunk's status.

    Chunks in ``archive_folder`` or the read-only ``older_archive`` count as cached and are never overwritten,
    so an interrupted run can resume. A chunk without a valid response is marked failed without failing the job.
    """
    launches_df = stage_pad_launches(spark, raw_log)
    pads = weather.top_launch_pads(
        launches_df, FacilityLookup(lookups.facilities(spark, facilities))
    )
    storage.make_folder(spark, archive_folder)
    archive_dfs = (
        weather_files.read_archive(spark, path)
        for path in (archive_folder, older_archive)
        if path
    )
    manifest_df = weather.build_chunk_manifest(
        weather.get_facility_date_ranges(launches_df, pads)
    )
    chunks_df = stage(
        weather.with_archive_status(
            manifest_df, functools.reduce(DataFrame.unionByName, archive_dfs)
        )
    )

    responses_df = weather_files.read_responses(spark, responses)
    fetched_df = stage(
        weather.get_first_valid_responses(
            chunks_df.filter(~F.col("stored")), responses_df
        )
    )
    if staged_row_count(fetched_df):
        weather_files.write_chunks(fetched_df, archive_folder)

    fetched_counts_df = fetched_df.select(
        *weather.CHUNK_KEY, "response_id", F.size("records").alias("fetched_records")
    )
    status = (
        F.when(F.col("stored"), "cached")
        .when(F.col("response_id").isNotNull(), "fetched")
        .otherwise("failed")
    )
    status_df = chunks_df.join(
        fetched_counts_df, list(weather.CHUNK_KEY), "left"
    ).select(
        *weather.CHUNK_KEY,
        status.alias("status"),
        "response_id",
        F.coalesce("records", "fetched_records", F.lit(0)).alias("records"),
    )
    output_df = write_table(status_df, output)
    failed_df = output_df.filter(F.col("status") == "failed").select(*weather.CHUNK_KEY)
    report(
        spark,
        output,
        chunks=staged_row_count(chunks_df),
        fetched=staged_row_count(fetched_df),
        failed=collect_records(failed_df),
    )
    return output_df


def upsert_weather_days(
    spark: SparkSession, weather_archive: str, responses: str, output: str
) -> DataFrame:
    """Upsert landed responses into the daily weather table, seeding it from the archive on the first run.

    The merge is idempotent and order-independent: each day keeps its most recently fetched values.
    """
    archived_df, fetched_df = in_parallel(
        spark,
        [
            lambda: stage(
                weather.get_archive_daily_weather(
                    weather_files.read_archive(spark, weather_archive)
                )
            ),
            lambda: stage(
                weather.get_response_daily_weather(
                    weather_files.read_responses(spark, responses), "last"
                )
            ),
        ],
    )
    table = KeyedTable(
        spark, output, MERGED_DAYS_SCHEMA, weather.DAY_KEY, weather.FETCH_ORDER
    )
    if not table.exists():
        table.replace(
            archived_df.withColumn("action", F.lit("kept")).to(MERGED_DAYS_SCHEMA)
        )
    archived_keys_df = archived_df.select(
        *weather.DAY_KEY, F.lit("replaced").alias("action")
    )
    table.merge(
        fetched_df.join(archived_keys_df, list(weather.DAY_KEY), "left").fillna(
            "inserted", ["action"]
        )
    )
    return table.read().drop("fetched_at")
