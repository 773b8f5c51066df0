import numpy as np
import pytest

from riskframe import cli
from riskframe.config import CATEGORICAL_INPUTS
from riskframe.jobs import features, launches, reports
from riskframe.jobs.reporting import read_report
from riskframe.plans import preparation
from riskframe.plans import reports as report_plans
from riskframe.plans.dataset import Dataset
from riskframe.plans.sql import load_sql
from riskframe.sources import schemas
from riskframe.streaming.runner import StreamRun
from tests.support import (
    as_tuples,
    assert_rows_equal,
    write_landing_file,
    make_raw_launch,
    run_sql,
    write_parquet,
)


def test_upsert_is_idempotent_and_handles_out_of_order_files(spark, tmp_path):
    rows = [
        make_raw_launch(launch_id, "Jan 01, 2000", location=None)
        for launch_id in (1, 2, 3)
    ]
    raw_log = write_parquet(tmp_path / "raw", rows, schemas.RAW_LAUNCHES)
    write_landing_file(
        tmp_path / "new",
        1,
        200,
        "1,first,Failure",
        "1,second,NA",
        '2,"Mon Jan 01, 2000",Success',
        "x,no id,",
    )
    write_landing_file(tmp_path / "old", 2, 100, "1,older,Failure", "4,TBD,Success")
    for landing_dir in ("new", "old", "new"):
        merged_df = launches.upsert_launches(
            spark,
            raw_log,
            tmp_path / landing_dir,
            tmp_path / "log",
            tmp_path / "quarantine",
        )
    assert_rows_equal(
        merged_df.select("launch_id", "datum", "status_mission", "file_id", "action"),
        [
            (1, "second", None, 1, "updated"),
            (2, "Mon Jan 01, 2000", "Success", 1, "unchanged"),
            (3, "Mon Jan 01, 2000", "Success", None, "unchanged"),
            (4, "TBD", "Success", 2, "inserted"),
        ],
    )
    assert_rows_equal(
        launches.get_quarantine_table(spark, tmp_path / "quarantine")
        .read()
        .select("datum"),
        [("no id",)],
    )


def test_feature_job_reports_match_output_table(spark, small_data, tmp_path):
    dataset = Dataset(spark, small_data)
    features_df = features.build_features(
        spark,
        dataset.path("raw_launches"),
        tmp_path / "clean",
        tmp_path / "features",
        **dataset.feature_sources(),
    )
    features_pdf = features_df.toArrow().to_pandas()
    cleaning_report, feature_report = (
        read_report(spark, tmp_path / name) for name in ("clean", "features")
    )
    assert (
        cleaning_report["rows_read"]
        == dataset.raw_log().count()
        == cleaning_report["rows_dropped"] + len(features_pdf)
    )
    assert (
        feature_report["groups"]
        == features_pdf[list(CATEGORICAL_INPUTS)].nunique().to_dict()
    )
    assert feature_report["missing_values"] == features_pdf.isna().sum().to_dict()
    assert feature_report["with_weather"] == features_pdf.weather_available.sum()


def test_cli_builds_features_from_csv_export(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)
    (tmp_path / "log.csv").write_text(
        ",Company Name,Location,Datum,Detail,Status Rocket, Rocket,Status Mission\n"
        '0,Acme,"LC-1, Kourou, France","Sat Jan 01, 2000 05:12 UTC",Electron Block 2 | Sat,Active,7.5,Success\n'
    )
    paths = {
        "--raw-log": "log.csv",
        "--clean-table": "clean.csv",
        "--output": "features",
    }
    cli.main(
        [
            "build-features",
            *(f"{option}={tmp_path / name}" for option, name in paths.items()),
        ]
    )
    (row,) = spark.read.parquet(str(tmp_path / "features")).collect()
    assert (
        row.launch_id,
        row.payload_capacity_kg,
        row.weather_available,
        row.temp_max_c,
    ) == (0, 300, False, None)


def test_quality_report_counts_missing_values_and_rows_per_decade(spark, tmp_path):
    rows = [
        make_raw_launch(1, "Jan 01, 1959"),
        make_raw_launch(2, "Jan 01, 1960", None),
        make_raw_launch(3, "soon"),
    ]
    raw_log = write_parquet(tmp_path / "raw", rows, schemas.RAW_LAUNCHES)
    assert_rows_equal(
        launches.quality_report(spark, raw_log, tmp_path / "out"),
        [(2, 1, 1959, 1960, 1, 2, 2, 1.0, 100.0)],
    )
    report = read_report(spark, tmp_path / "out")
    assert report["rows_per_decade"] == {"1950": 1, "1960": 1}
    assert [
        report["missing_values"][name] for name in ("country", "location", "cost_musd")
    ] == [0, 1, 2]


def test_cli_parses_streaming_options():
    command = "stream-weather-days --responses in --output out --checkpoint run --files-per-batch 3"
    args = cli.build_parser().parse_args(command.split())
    assert cli._build_kwargs(args.job, args) == {
        "responses": "in",
        "output": "out",
        "run": StreamRun("run", 3),
    }


def test_cli_parses_training_options():
    def parse_job_kwargs(command: str) -> dict:
        args = cli.build_parser().parse_args(f"{command} --output out".split())
        return cli._build_kwargs(args.job, args)

    deploy_kwargs = parse_job_kwargs(
        "deploy-candidates --raw-log in --scenarios what-if --test-share 0.3 --folds 3 --min-count 5"
    )
    assert (
        deploy_kwargs["sources"].min_count,
        deploy_kwargs["options"].test_share,
        deploy_kwargs["options"].folds,
    ) == (5, 0.3, 3)
    assert parse_job_kwargs("tune-grouping --raw-log in --min-counts 2 4")[
        "min_counts"
    ] == [2, 4]
    assert (
        parse_job_kwargs(
            "global-importance --features in --model saved --background-rows 7"
        )["background_rows"]
        == 7
    )


def test_feature_refresh_writes_only_changed_rows_without_target_leakage(
    spark, tmp_path
):
    statuses = ["Success", "Failure", "Success", "Failure", "Success", "Failure"]
    rows = [
        make_raw_launch(launch_id, f"Jan 0{launch_id}, 2000", None, status)
        for launch_id, status in enumerate(statuses, 1)
    ]
    raw_log = write_parquet(tmp_path / "raw", rows, schemas.RAW_LAUNCHES)
    features_path = tmp_path / "features"

    def refresh():
        features_df = features.refresh_features(
            spark, raw_log, tmp_path / "landing", features_path
        )
        return features_df.select(
            "launch_id", "vehicle_prior_flights", "vehicle_prior_success_rate", "is_new"
        )

    write_landing_file(
        tmp_path / "landing", 1, 100, "4,TBD,Failure", '7,"Mon Jan 07, 2000",Failure'
    )
    unchanged = [(1, 0, 0.5, False), (2, 1, 1.0, False), (3, 2, 0.5, False)]
    for _ in range(2):
        assert_rows_equal(
            refresh(),
            [*unchanged, (5, 3, 2 / 3, False), (6, 4, 0.75, False), (7, 5, 0.6, True)],
        )
    _, changes_path = sorted(features_path.glob("0*"))
    assert_rows_equal(
        spark.read.parquet(str(changes_path)).select("launch_id"),
        [(4,), (5,), (6,), (7,)],
    )


def test_missing_table_or_column_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        reports.historical_dashboard(spark, tmp_path / "absent", tmp_path / "out")
    missing_column_path = write_parquet(
        tmp_path / "raw", [], schemas.columns(schemas.RAW_LAUNCHES[:-1])
    )
    with pytest.raises(ValueError, match="status_mission"):
        launches.clean_launches(spark, missing_column_path, tmp_path / "out")


def test_approx_distinct_counts_are_within_tolerance(spark, medium_data):
    sql = f"""
        SELECT coalesce(decade::VARCHAR, 'all'), count(*),
            count(DISTINCT rocket_family), count(DISTINCT launch_site), count(DISTINCT payload_desc)
        FROM ({load_sql("clean_launches")}) GROUP BY ROLLUP (decade)"""
    estimates = sorted(
        as_tuples(report_plans.approx_distinct_profile(spark, medium_data))
    )
    for estimate, exact in zip(
        estimates, sorted(as_tuples(run_sql(sql, medium_data))), strict=True
    ):
        assert estimate[:2] == exact[:2] and estimate[2:] == pytest.approx(
            exact[2:], rel=0.03
        )


def test_approx_frequent_values_include_all_heavy_hitters(spark, large_data):
    exact_counts = {
        row[:2]: row[2]
        for row in as_tuples(run_sql(load_sql("category_values"), large_data))
    }
    total = sum(exact_counts.values()) // 3
    estimates = {
        row[:2]: row[2:]
        for row in as_tuples(report_plans.approx_frequent_values(spark, large_data))
    }
    assert {
        value for value, count in exact_counts.items() if count >= 0.01 * total
    } <= set(estimates)
    for value, (count, row_count) in estimates.items():
        assert (
            row_count == total
            and exact_counts[value] >= 0.005 * total
            and abs(count - exact_counts[value]) <= 0.001 * total
        )


def test_approx_medians_are_within_rank_tolerance(spark, small_data):
    train_pdf = (
        run_sql(load_sql("numeric_cells"), small_data)
        .to_pandas()
        .query("split == 'train'")
        .dropna()
    )
    estimates = as_tuples(preparation.approx_training_medians(spark, small_data))
    assert len(estimates) == 14
    for feature, count, median in estimates:
        values = train_pdf.value[train_pdf.feature == feature]
        assert (
            count == len(values)
            and max(np.sum(values < median), np.sum(values > median))
            <= 0.501 * count + 1
        )
