"""Run reports: summary metrics that a job logs and writes alongside its output."""

import json
import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources import storage
from riskframe.sources.tables import collect_at_most

log = logging.getLogger("riskframe.report")

# Spark ignores files with a leading underscore, so the report can be stored in a table's directory.
REPORT_FILE = "_report.json"
_MAX_REPORT_ROWS = 10_000


def report(spark: SparkSession, folder: str, **metrics) -> None:
    """Log the metrics and write them to ``folder``. Call this last, once the job's output is complete."""
    log.info("%s: %s", folder, json.dumps(metrics, default=str))
    storage.write_json(
        spark,
        storage.join(folder, REPORT_FILE),
        {**metrics, "finished_at": datetime.now(UTC)},
    )


def read_report(spark: SparkSession, folder: str) -> dict | None:
    """Return the report in ``folder``, or ``None`` if it is missing or is not valid JSON."""
    try:
        return storage.read_json(spark, storage.join(folder, REPORT_FILE))
    except (FileNotFoundError, json.JSONDecodeError):
        return None


def run_unless_done(
    spark: SparkSession, folder: str, inputs: dict, work: Callable[[], object]
) -> str:
    """Run ``work`` unless the report in ``folder`` records a completed run with the same ``inputs``.

    Returns the completion timestamp, which downstream stages that read ``folder`` can include in their inputs.
    """
    if (read_report(spark, folder) or {}).get("inputs") == inputs:
        log.info("Reusing %s", folder)
    else:
        storage.write_json(spark, storage.join(folder, REPORT_FILE), {})
        work()
        final_report = {
            **(read_report(spark, folder) or {}),
            "inputs": inputs,
            "finished_at": datetime.now(UTC),
        }
        storage.write_json(spark, storage.join(folder, REPORT_FILE), final_report)
    return read_report(spark, folder)["finished_at"]


def collect_records(summary_df: DataFrame) -> list[dict]:
    """Collect a small summary DataFrame as a list of dicts for use in a report."""
    return [
        row.asDict(recursive=True)
        for row in collect_at_most(summary_df, _MAX_REPORT_ROWS, "A report")
    ]
