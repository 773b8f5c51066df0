"""Run checkpointed streaming queries that can restart without losing or duplicating input."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from riskframe.jobs.reporting import log, report
from riskframe.sources import schemas, storage
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.tables import read_stream

_POLL_SECONDS = 2
_TOTALS_FILE = "_totals.json"


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    Without ``interval_seconds``, the query processes all available data and stops; otherwise it runs indefinitely.
    """

    checkpoint: str
    files_per_batch: int | None = None
    interval_seconds: int | None = None

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        return read_stream(spark, path, schema, self.files_per_batch)

    def append(self, stream_df: DataFrame, output: str) -> None:
        """Append the stream to a Parquet table exactly once."""
        self._run(stream_df.writeStream.format("parquet").option("path", str(output)))

    def append_counted(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame, Observation], DataFrame],
        output: str,
    ) -> None:
        """Append each transformed batch exactly once and report running totals of the observed counts.

        A single rename commits each batch and its running totals as the partition ``batch=<id>``.
        This keeps rows and counts consistent after a crash and makes batch replays idempotent.
        """
        spark = stream_df.sparkSession
        staging_folder = storage.create_temp_folder(spark, output, "_incoming")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            prev_path, batch_path = (
                storage.join(output, f"batch={i}") for i in (batch_id - 1, batch_id)
            )
            if not storage.exists(spark, batch_path):
                staging_path = storage.join(staging_folder, str(batch_id))
                observation = Observation()
                transform(batch_df, observation).write.parquet(staging_path)
                totals = Counter(
                    storage.read_json(spark, storage.join(prev_path, _TOTALS_FILE))
                    if batch_id
                    else {}
                )
                totals.update(observation.get)
                storage.write_json(
                    spark, storage.join(staging_path, _TOTALS_FILE), totals
                )
                storage.rename_if_absent(spark, staging_path, batch_path)
            report(
                spark,
                output,
                **storage.read_json(spark, storage.join(batch_path, _TOTALS_FILE)),
            )

        self._run(stream_df.writeStream.foreachBatch(write_batch))

    def merge(
        self,
        stream_df: DataFrame,
        table: KeyedTable,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``transform`` to each batch and upsert the result into ``table``. Batch replays are idempotent."""
        self._run(
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: table.merge(transform(batch_df))
            )
        )

    def keep_totals(
        self, agg_df: DataFrame, key: Sequence[str], output: str
    ) -> DataFrame:
        """Materialise a streaming aggregate as a table; each batch upserts only the groups that changed."""
        table = KeyedTable(
            agg_df.sparkSession,
            output,
            schemas.columns(agg_df.schema, batch="bigint"),
            key,
            ["batch"],
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.merge(batch_df.withColumn("batch", F.lit(batch_id).cast("bigint")))

        self._run(agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch))
        return table.read().drop("batch")

    def _run(self, writer: DataStreamWriter) -> None:
        interval = self.interval_seconds
        trigger_options = (
            {"processingTime": f"{interval} seconds"}
            if interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", str(self.checkpoint))
            .trigger(**trigger_options)
            .start()
        )
        last_batch_id, stopped = -1, False
        try:
            while not stopped:
                stopped = query.awaitTermination(_POLL_SECONDS)
                for progress in query.recentProgress:
                    if progress.batchId > last_batch_id and progress.numInputRows:
                        last_batch_id = progress.batchId
                        log.info(
                            "Batch %d took in %d rows",
                            last_batch_id,
                            progress.numInputRows,
                        )
        finally:
            query.stop()
