"""Jobs that ingest, clean and validate the launch log."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskframe.config import ID_COL
from riskframe.jobs.reporting import collect_records, report
from riskframe.operators import cleaning, merging, profiling
from riskframe.session import in_parallel
from riskframe.sources import schemas
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.launch_files import (
    parse_deliveries,
    read_csv_log,
    read_deliveries,
    read_raw_log,
)
from riskframe.sources.tables import stage, write_table

DELIVERED_RECORDS_SCHEMA = schemas.columns(
    schemas.RAW_LAUNCHES, landed_at="timestamp", file_id="bigint", record_no="int"
)
MERGED_LOG_SCHEMA = schemas.columns(DELIVERED_RECORDS_SCHEMA, action="string")


def import_launch_log(
    spark: SparkSession, export: str, output: str, single_line_records: bool = False
) -> DataFrame:
    """Convert a CSV export into a raw log that downstream jobs can read in parallel.

    Set ``single_line_records`` if no field contains a line break, so that a large file can be split across tasks.
    """
    return write_table(read_csv_log(spark, export, single_line_records), output)


def ingest_launch_files(spark: SparkSession, deliveries: str, output: str) -> DataFrame:
    """Ingest delivered CSV files from a landing directory or a table of files into a single raw table."""
    return write_table(
        parse_deliveries(read_deliveries(spark, deliveries)).drop("landed_at"), output
    )


def clean_launches(spark: SparkSession, raw_log: str, output: str) -> DataFrame:
    """Write the typed, labelled launch table, and report how many raw rows were read and dropped."""
    observation = Observation()
    launches_df = write_table(
        cleaning.clean_launches(read_raw_log(spark, raw_log), observation), output
    )
    report(spark, output, **observation.get)
    return launches_df


def quarantine_launches(spark: SparkSession, raw_log: str, output: str) -> DataFrame:
    """Write the raw rows rejected during cleaning, with the rejection reason, so that they can be corrected."""
    return write_table(
        cleaning.get_rejected_launches(read_raw_log(spark, raw_log)), output
    )


def quality_report(spark: SparkSession, raw_log: str, output: str) -> DataFrame:
    """Write a one-row summary of the cleaned log, and report missing values per column and rows per decade."""
    raw_df = read_raw_log(spark, raw_log)
    return write_quality_report(cleaning.clean_launches(raw_df), raw_df.count(), output)


def write_quality_report(
    launches_df: DataFrame, raw_row_count: int, output: str
) -> DataFrame:
    spark = launches_df.sparkSession
    counts_df = stage(profiling.quality_counts(launches_df))
    summary_df, missing_counts, decade_records = in_parallel(
        spark,
        [
            lambda: write_table(
                profiling.quality_report(counts_df, raw_row_count), output
            ),
            lambda: counts_df.select("missing.*").groupBy().sum().fillna(0).first(),
            lambda: collect_records(
                counts_df.groupBy("decade").agg(F.sum("rows").alias("rows"))
            ),
        ],
    )
    rows_per_decade = dict(
        sorted((record["decade"], record["rows"]) for record in decade_records)
    )
    report(
        spark,
        output,
        missing_values=dict(zip(launches_df.columns, missing_counts)),
        rows_per_decade=rows_per_decade,
    )
    return summary_df


def get_quarantine_table(spark: SparkSession, quarantine: str) -> KeyedTable:
    """Return the quarantine table for delivered records with no launch id."""
    return KeyedTable(
        spark,
        quarantine,
        DELIVERED_RECORDS_SCHEMA,
        ["file_id", "record_no"],
        ["landed_at"],
    )


def upsert_launches(
    spark: SparkSession, raw_log: str, deliveries: str, output: str, quarantine: str
) -> DataFrame:
    """Upsert delivered launches into the stored log, which is initialized from ``raw_log``.

    The latest delivered record for each launch is kept, so merges are idempotent and order-independent.
    ``action`` describes the change relative to ``raw_log``. Records with no launch id go to ``quarantine``.
    """
    raw_df = read_raw_log(spark, raw_log)
    table = KeyedTable(
        spark, output, MERGED_LOG_SCHEMA, [ID_COL], merging.DELIVERY_ORDER
    )
    updates_df = stage(parse_deliveries(read_deliveries(spark, deliveries)))
    quarantine_table = get_quarantine_table(spark, quarantine)

    def merge_updates() -> None:
        if not table.exists():
            table.replace(
                raw_df.withColumn("action", F.lit("unchanged")).to(MERGED_LOG_SCHEMA)
            )
        table.merge(
            merging.with_merge_action(merging.get_latest_records(updates_df), raw_df)
        )

    in_parallel(
        spark,
        [
            merge_updates,
            lambda: quarantine_table.merge(updates_df.filter(F.col(ID_COL).isNull())),
        ],
    )
    return table.read().drop("landed_at", "record_no")
