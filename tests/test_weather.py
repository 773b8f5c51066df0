import json
from datetime import date, datetime

import pytest

from riskframe.jobs import weather as jobs
from riskframe.jobs.reporting import read_report
from riskframe.operators import weather
from riskframe.sources import schemas
from tests.support import (
    as_tuples,
    assert_rows_equal,
    make_df,
    make_raw_launch,
    build_weather_response,
    write_parquet,
)

NOON = datetime(2021, 1, 1, 12)


def test_archive_scan_parses_valid_files_and_rejects_malformed(spark, tmp_path):
    day = '{"date": "1960-01-01", "temp_max_c": 2}'
    # Synthetic test data: files that are truncated, misnamed or not a JSON array of objects.
    invalid_files = {
        "A_1970s.json": f'[{day}, {{"date": "19',
        "A_1980s.json": f"[{day}] trailing",
        "A_1981s.json": f"[{day}]]",
        "A_1982s.json": f"[{day}],[]] junk",
        "A_1983s.json": '[{"date": "1960-01-01", "temp_max_c": NaN}]',
        "A_1990s.json": day,
        "A_2000s.json": f"[{day}, 3]",
        "A_2001s.json": f"[{day}, null]",
        "A_2010s.json": "[{'date': '1960-01-01'}]",
        "A_60s.json": f"[{day}]",
    }
    dirty_day = '{"date": "1960-02-30", "wind_speed_max_kmh": "7", "temp_max_c": [1], "precipitation_mm": 0.5, "note": {}}'
    archive = tmp_path / "archive"
    archive.mkdir()
    valid_files = {
        "Cape_Far 1%_1960s.json": f" [{day}, {dirty_day}, {{}}]\n",
        "A_1960s.json": "[]",
    }
    for name, content in (valid_files | invalid_files).items():
        (archive / name).write_text(content)
    records = jobs.scan_weather_archive(
        spark, archive, tmp_path / "days", tmp_path / "rejects"
    )
    expected = [
        (1, date(1960, 1, 1), None, 2.0, None),
        (2, None, None, None, 0.5),
        (3, None, None, None, None),
    ]
    assert_rows_equal(
        records,
        [
            ("Cape_Far 1%_1960s.json", "Cape Far 1%", 1960, *record)
            for record in expected
        ],
    )
    assert read_report(spark, tmp_path / "days")["rejected_examples"] == sorted(
        invalid_files
    )


def test_flatten_weather_rejects_invalid_responses(spark, tmp_path):
    valid_body = build_weather_response(
        {"1999-01-01": 1e-3, "soon": "8", "1999-01-02": True}
    )
    # Synthetic test data: bodies that are truncated, have mismatched array lengths or are not a single JSON object.
    invalid_bodies = [
        None,
        "<html>",
        valid_body[:-9],
        valid_body + "}",
        f"[{valid_body}]",
        '{"daily": {"time": ["1999-01-01"]}}',
    ]
    invalid_bodies += [valid_body + ",1]", valid_body + ",[]] junk"]
    responses = [
        (200, valid_body),
        (200, "{}"),
        (429, valid_body),
        (None, valid_body),
        *((200, body) for body in invalid_bodies),
    ]
    rows = [
        (response_id, "A", 1999, 1999, NOON, *response)
        for response_id, response in enumerate(responses)
    ]
    path = write_parquet(tmp_path / "responses", rows * 2, schemas.WEATHER_RESPONSES)
    days_df = jobs.flatten_weather(spark, path, tmp_path / "days", tmp_path / "rejects")
    assert_rows_equal(
        days_df.drop("temp_max_c", "precipitation_mm"),
        [
            (0, "A", 1, date(1999, 1, 1), 0.001),
            (0, "A", 2, None, None),
            (0, "A", 3, date(1999, 1, 2), None),
        ],
    )
    assert read_report(spark, tmp_path / "days")["rejected_examples"] == list(
        range(2, len(responses))
    )


def test_chunk_manifest_splits_date_ranges_at_decade_boundaries(spark):
    schema = "site_key string, first_launch_day date, last_launch_day date"
    date_ranges = make_df(spark, [("A b", date(1957, 10, 4), date(1971, 3, 1))], schema)
    chunks = weather.build_chunk_manifest(date_ranges).select(
        "chunk_start", "chunk_end", "file_name"
    )
    years = [(1957, 1959), (1960, 1969), (1970, 1971)]
    assert_rows_equal(
        chunks, [(start, end, f"A_b_{start}s.json") for start, end in years]
    )


@pytest.fixture
def raw_log(tmp_path) -> str:
    launches = [
        make_raw_launch(1, "Jan 01, 1959", "P1, Kourou, Land"),
        make_raw_launch(2, "Jan 01, 1960", "P1, Elsewhere, Land"),
        make_raw_launch(3, "Jan 01, 1981", "P1, Kourou, Land"),
        make_raw_launch(4, "Jan 01, 1959", "P2, Elsewhere, Land"),
        make_raw_launch(5, "Jan 01, 1960", "P2, Kourou, Land"),
    ]
    return write_parquet(tmp_path / "raw", launches, schemas.RAW_LAUNCHES)


def test_backfill_writes_missing_chunks_idempotently(spark, tmp_path, raw_log):
    archive = tmp_path / "archive"
    archive.mkdir()
    (archive / "Kourou_1959s.json").write_text("[")
    responses = [
        (1, 1959, 1959, 200, build_weather_response({"1959-01-01": 1.0})),
        (2, 1960, 1969, 429, "{}"),
        (
            3,
            1960,
            1969,
            200,
            build_weather_response({"1960-01-01": None, "never": 3.0}),
        ),
        (4, 1960, 1969, 200, build_weather_response({"1960-01-01": 4.0})),
        (5, 1970, 1979, 200, "{}"),
        (6, 1980, 1989, 200, build_weather_response({"1981-01-01": 6.0})),
    ]
    rows = [
        (response_id, "Kourou", start, end, NOON, *response)
        for response_id, start, end, *response in responses
    ]
    responses_path = write_parquet(
        tmp_path / "responses", rows, schemas.WEATHER_RESPONSES
    )

    def run_backfill() -> list[tuple]:
        chunks = jobs.weather_backfill(
            spark, raw_log, responses_path, archive, tmp_path / "chunks"
        )
        return sorted(
            as_tuples(chunks.select("chunk_start", "status", "response_id", "records"))
        )

    def snapshot_archive() -> dict:
        return {
            file.name: (file.stat().st_mtime_ns, file.read_text())
            for file in archive.glob("K*.json")
        }

    assert run_backfill() == [
        (1959, "cached", None, 0),
        (1960, "fetched", 3, 2),
        (1970, "fetched", 5, 0),
        (1980, "failed", None, 0),
    ]
    snapshot = snapshot_archive()
    assert (
        snapshot["Kourou_1959s.json"][1] == "["
        and json.loads(snapshot["Kourou_1970s.json"][1]) == []
    )
    assert [row[1::2] for row in run_backfill()] == [
        ("cached", 0),
        ("cached", 2),
        ("cached", 0),
        ("failed", 0),
    ]
    assert snapshot_archive() == snapshot

    enriched_df = jobs.enrich_weather(spark, raw_log, archive, tmp_path / "enriched")
    expected = [
        (1, "Kourou", False),
        (2, "Kourou", True),
        (3, "Kourou", False),
        (4, None, False),
        (5, None, False),
    ]
    assert_rows_equal(enriched_df, [(*row, None, None, None) for row in expected])


def test_weather_upsert_handles_out_of_order_and_duplicate_responses(spark, tmp_path):
    days_json = json.dumps(
        [{"date": f"2000-01-0{day}", "wind_speed_max_kmh": 0.0} for day in (1, 2)]
    )
    archive = write_parquet(
        tmp_path / "archive.parquet",
        [("A_2000s.json", days_json)],
        schemas.WEATHER_FILES,
    )
    wind_speeds = {
        2: {"2000-01-02": None, "2000-01-03": 2.0},
        1: {"2000-01-03": 1.0, "2000-01-04": 1.0},
    }
    for response_id in (2, 1, 1):
        response = (
            response_id,
            "A",
            2000,
            2000,
            NOON,
            200,
            build_weather_response(wind_speeds[response_id]),
        )
        path = write_parquet(
            tmp_path / f"responses-{response_id}", [response], schemas.WEATHER_RESPONSES
        )
        merged_df = jobs.upsert_weather_days(
            spark, archive, path, str(tmp_path / "days")
        )
    assert_rows_equal(
        merged_df.selectExpr(
            "day(date)", "wind_speed_max_kmh", "response_id", "action"
        ),
        [
            (1, 0.0, None, "kept"),
            (2, None, 2, "replaced"),
            (3, 2.0, 2, "inserted"),
            (4, 1.0, 1, "inserted"),
        ],
    )


def test_store_weather_days_preserves_edge_case_keys_and_untouched_partitions(
    spark, tmp_path
):
    (tmp_path / "archive").mkdir()

    def ingest(name: str, *responses: tuple[str, dict]):
        rows = [
            (i, site, 1999, 2000, NOON, 200, build_weather_response(wind_speeds))
            for i, (site, wind_speeds) in enumerate(responses)
        ]
        responses_path = write_parquet(tmp_path / name, rows, schemas.WEATHER_RESPONSES)
        days_df = jobs.store_weather_days(
            spark, tmp_path / "archive", responses_path, tmp_path / "days"
        )
        return days_df.select("site_key", "decade", "wind_speed_max_kmh")

    ingest(
        "first",
        ("", {"1999-01-01": 1}),
        ("x" * 300, {"1999-01-01": 2}),
        ("A", {"1999-01-01": 3, "2000-01-01": 4}),
    )
    expected = [
        ("", 1990, 1.0),
        ("x" * 300, 1990, 2.0),
        ("A", 1990, 3.0),
        ("A", 2000, 5.0),
    ]
    assert_rows_equal(ingest("second", ("A", {"2000-01-01": 5})), expected)
