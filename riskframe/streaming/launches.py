"""Streaming jobs for launch records. No watermark is set, so late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.config import HISTORY_KEYS, ID_COL, LABEL_COL, TIME_COL
from riskframe.operators import cleaning, merging
from riskframe.sources import launch_files, schemas
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.tables import repartition_small_scan
from riskframe.streaming.runner import StreamRun

_TYPED_LAUNCH_FIELDS = [
    field for field in schemas.LAUNCHES if field.name not in schemas.RAW_FIELDS
]
VERSIONED_LAUNCHES = schemas.columns(
    _TYPED_LAUNCH_FIELDS, landed_at="timestamp", file_id="bigint", record_no="int"
)


def _read_clean_launches(
    spark: SparkSession, raw_log: str, run: StreamRun
) -> DataFrame:
    return cleaning.clean_launches(run.read(spark, raw_log, schemas.RAW_LAUNCHES))


def stream_clean_launches(
    spark: SparkSession, raw_log: str, output: str, run: StreamRun
) -> DataFrame:
    """Clean raw records as they arrive and append them to the launch table exactly once.

    After each batch, the report contains the cumulative counts of rows read and dropped.
    """
    run.append_counted(
        run.read(spark, raw_log, schemas.RAW_LAUNCHES), cleaning.clean_launches, output
    )
    return spark.read.schema(schemas.LAUNCHES).parquet(str(output)).drop("batch")


def stream_success_rates(
    spark: SparkSession, raw_log: str, output: str, run: StreamRun
) -> DataFrame:
    """Maintain running launch counts and success rates by year and country."""
    key_cols = ["year", "country"]
    totals_df = (
        _read_clean_launches(spark, raw_log, run)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("launches"),
            F.sum(LABEL_COL).alias("successes"),
            F.avg(LABEL_COL).alias("success_rate"),
        )
    )
    return run.keep_totals(totals_df, key_cols, output)


def stream_track_records(
    spark: SparkSession, raw_log: str, output: str, run: StreamRun
) -> DataFrame:
    """Maintain launch history statistics for each rocket family, launch site and country."""
    key_cols = ["kind", "name"]
    entity_cols = [F.col(column).alias(kind) for kind, column in HISTORY_KEYS.items()]
    flights_df = _read_clean_launches(spark, raw_log, run).unpivot(
        [TIME_COL, ID_COL, LABEL_COL], entity_cols, *key_cols
    )
    stats_df = flights_df.groupBy(*key_cols).agg(
        F.count("*").alias("flights"),
        F.avg(LABEL_COL).alias("success_rate"),
        F.min(TIME_COL).alias("first_launch"),
        F.max(TIME_COL).alias("last_launch"),
        F.max(F.struct(TIME_COL, ID_COL, LABEL_COL))[LABEL_COL].alias("last_outcome"),
    )
    return run.keep_totals(stats_df, key_cols, output)


def stream_upsert_launches(
    spark: SparkSession, raw_log: str, deliveries: str, output: str, run: StreamRun
) -> DataFrame:
    """Upsert new and corrected launches from delivered files into a clean table initialised from ``raw_log``.

    An invalid record deletes its launch. It remains in the stored table as a tombstone, so that an
    older file arriving late cannot reinsert the launch.
    """
    table = KeyedTable(
        spark, output, VERSIONED_LAUNCHES, [ID_COL], merging.DELIVERY_ORDER
    )
    if not table.exists():
        table.replace(
            cleaning.clean_launches(launch_files.read_raw_log(spark, raw_log)).to(
                VERSIONED_LAUNCHES
            )
        )

    def parse_updates(files_df: DataFrame) -> DataFrame:
        records_df = launch_files.parse_deliveries(
            repartition_small_scan(files_df, "file_id")
        )
        return cleaning.parse_launches(merging.get_latest_records(records_df))

    run.merge(
        launch_files.stream_deliveries(spark, deliveries, run.files_per_batch),
        table,
        parse_updates,
    )
    return table.read().filter(cleaning.is_valid()).drop("landed_at", "record_no")
