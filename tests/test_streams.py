"""Tests for streaming jobs with multiple micro-batches, out-of-order data and restarts."""

import functools
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskframe.jobs.reporting import read_report
from riskframe.plans.sql import load_sql
from riskframe.session import in_parallel
from riskframe.sources import schemas
from riskframe.streaming import launches, scores, weather
from riskframe.streaming.runner import StreamRun
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    write_landing_file,
    make_raw_launch,
    write_parquet,
)

# Maps the name of each reference SQL query to its streaming job and source table.
STREAMS = {
    "clean_launches": (launches.stream_clean_launches, "raw_launches"),
    "stream_success_rates": (launches.stream_success_rates, "raw_launches"),
    "stream_track_records": (launches.stream_track_records, "raw_launches"),
    "stream_weather_days": (weather.stream_weather_days, "weather_responses"),
    "stream_forecast_monitor": (scores.stream_forecast_monitor, "forecasts"),
    "stream_score_scenarios": (scores.stream_score_scenarios, "scenarios"),
}


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def final_tables(spark, small_data, tmp_path_factory) -> dict:
    def run_with_restart(name: str, folder: Path):
        job, table_name = STREAMS[name]
        source = pq.read_table(f"{small_data}/{table_name}.parquet")
        batch_indices = np.array_split(
            np.random.default_rng(1).permutation(len(source)), 3
        )
        model_args = [small_data] if job is scores.stream_score_scenarios else []
        run_job = functools.partial(
            job,
            spark,
            folder / "in",
            *model_args,
            folder / "out",
            StreamRun(folder / "run", 1),
        )
        (folder / "in").mkdir()
        for batch_id in (0, 1):
            pq.write_table(
                source.take(batch_indices[batch_id]),
                folder / "in" / f"{batch_id}.parquet",
            )
        run_job()
        delete_last_commit(folder / "run")
        pq.write_table(source.take(batch_indices[2]), folder / "in" / "2.parquet")
        return run_job()

    jobs = [
        functools.partial(run_with_restart, name, tmp_path_factory.mktemp(name))
        for name in STREAMS
    ]
    return dict(zip(STREAMS, in_parallel(spark, jobs)))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_crash_recovery(final_tables, small_data, name):
    assert_matches_sql(final_tables[name], load_sql(name), small_data)


def test_dropped_rows_are_counted_once_across_restarts_replays_and_idle_runs(
    spark, tmp_path
):
    def write_batch(batch_id: int) -> None:
        rows = [
            make_raw_launch(batch_id, "Jan 01, 1960"),
            make_raw_launch(batch_id + 10, "Feb 30, 1960"),
        ]
        write_parquet(
            tmp_path / "in" / f"{batch_id}.parquet", rows, schemas.RAW_LAUNCHES
        )

    def run_job() -> tuple[int, int, int]:
        df = launches.stream_clean_launches(
            spark, tmp_path / "in", tmp_path / "out", StreamRun(tmp_path / "run", 1)
        )
        report = read_report(spark, tmp_path / "out")
        return report["rows_read"], report["rows_dropped"], df.count()

    write_batch(0)
    write_batch(1)
    assert run_job() == run_job() == (4, 2, 2)
    delete_last_commit(tmp_path / "run")
    assert run_job() == (4, 2, 2)
    write_batch(2)
    assert run_job() == (6, 3, 3)


def test_late_arriving_file_does_not_restore_or_overwrite_launches(spark, tmp_path):
    raw_log = write_parquet(
        tmp_path / "raw",
        [make_raw_launch(n, "Jan 01, 1960") for n in (1, 2, 3)],
        schemas.RAW_LAUNCHES,
    )
    landing_dir = tmp_path / "landing"

    def run_job():
        df = launches.stream_upsert_launches(
            spark, raw_log, landing_dir, tmp_path / "out", StreamRun(tmp_path / "run")
        )
        return df.select("launch_id", "mission_success", "file_id")

    write_landing_file(
        landing_dir, 1, 10**9, "1,TBD,Success", '2,"Mon Jan 01, 1960",Failure'
    )
    assert_rows_equal(run_job(), [(2, 0, 1), (3, 1, None)])
    write_landing_file(
        landing_dir,
        2,
        10**8,
        *(f'{launch_id},"Mon Jan 01, 1960",Success' for launch_id in (1, 2, 4, "")),
    )
    assert_rows_equal(run_job(), [(2, 0, 1), (3, 1, None), (4, 1, 2)])
