from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from riskframe.functions import dates, launch, risk, text
from tests.support import as_tuples, make_df


def assert_expression_results(spark, expression, cases, data_type="string"):
    input_df = make_df(spark, [(value,) for value in cases], f"value {data_type}")
    assert (
        dict(as_tuples(input_df.select("value", expression(F.col("value"))))) == cases
    )


def test_parses_launch_dates(spark):
    invalid = [
        *(
            "Wed Feb 30, 2000",
            "Mon Feb 29, 1900",
            "Sat Jan 01, 2000 24:00 UTC",
            "Sat Jan 01, 2000 10:60 UTC",
        ),
        *(
            "sat jan 01, 2000",
            "Sat Jan 1, 2000",
            " Sat Jan 01, 2000",
            "Sat Jan 01, 2000\n",
            "Xyz Jan 01, 2000",
        ),
        *(
            "Sat Jan 01, 0000",
            "Sat Jan 00, 2000",
            "Sat Jan 01, 2000 05:12:30 UTC",
            "2000-01-01",
            "TBD",
            "",
            None,
        ),
    ]
    valid = {
        "Sat Jan 01, 2000 05:12 UTC": datetime(2000, 1, 1, 5, 12),
        "Mon Oct 04, 1957 19:28": datetime(1957, 10, 4, 19, 28),
        "Tue Feb 29, 2000": datetime(2000, 2, 29),
        "Sun Dec 31, 2000 UTC": datetime(2000, 12, 31),
        "Sun Mar 08, 2020 02:30 UTC": datetime(2020, 3, 8, 2, 30),
    }
    assert_expression_results(
        spark, dates.parse_launch_date, valid | dict.fromkeys(invalid)
    )


def test_require_time_rejects_date_only_values(spark):
    cases = {
        "Sat Jan 01, 2000": None,
        "Sat Jan 01, 2000 05:12 UTC": datetime(2000, 1, 1, 5, 12),
    }
    assert_expression_results(
        spark, lambda value: dates.parse_launch_date(value, require_time=True), cases
    )


def test_parses_iso_dates(spark):
    invalid = [
        "2001-02-29",
        "2000",
        "2000-1-1",
        "2000-01-01T00:00",
        " 2000-01-01",
        None,
    ]
    assert_expression_results(
        spark,
        dates.parse_iso_day,
        {"1960-02-29": date(1960, 2, 29)} | dict.fromkeys(invalid),
    )


def test_elapsed_days_are_whole_24_hour_periods(spark):
    start = F.expr("TIMESTAMP_NTZ '2020-03-07 23:00:00'")
    cases = {
        datetime(2020, 3, 8, 1): 0,
        datetime(2020, 3, 8, 22, 59): 0,
        datetime(2020, 3, 8, 23): 1,
    }
    assert_expression_results(
        spark,
        lambda value: dates.timestamp_diff("DAY", start, value),
        cases,
        "timestamp_ntz",
    )


def test_extracts_rocket_family(spark):
    cases = {
        "Lark 9 Block 5 | A | B": "Lark 9",
        "\u3000Lark\xa09\tBLOCK\u2003 12 heavy\n|x": "Lark 9 heavy",
        "Lark block1 Block 2": "Lark",
        "Lark-Block 5-X": "Lark--X",
        "Lark/Block D": "Lark/Block D",
        "Roadblock 5": "Roadblock 5",
        "éBlock 5": "éBlock 5",
        "Lark Block 5a": "Lark Block 5a",
        "block3 |": "unknown",
        "": "unknown",
        None: "unknown",
    }
    assert_expression_results(spark, launch.rocket_family, cases)


def test_extracts_payload_description(spark):
    cases = {
        "a | Sat  1\xa0| c": "Sat  1",
        "a |": "",
        "a": "unknown",
        None: "unknown",
        "a|" + "x" * 30000: "x" * 30000,
    }
    assert_expression_results(spark, launch.payload_desc, cases)


def test_extracts_location_fields(spark):
    cases = {
        "\xa0Pad 1 , Base\t, Region,Land\u3000": ["Pad 1", "Base", "Land"],
        "Sea": ["Sea", None, "Sea"],
        " ,": ["", "", ""],
        None: ["unknown", None, "unknown"],
    }
    extractors = (launch.launch_site, launch.facility_field, launch.country)
    assert_expression_results(
        spark, lambda value: F.array(*(extract(value) for extract in extractors)), cases
    )


def test_parses_costs(spark):
    invalid = [
        "nan",
        "inf",
        "Infinity",
        "1e999",
        "5d",
        "5f",
        "0x10",
        "$62",
        "12-15",
        ".",
        "",
        None,
    ]
    valid = {"1,160.0": 1160.0, "\xa048 ": 48.0, "-.5": -0.5, "1e3": 1e3}
    assert_expression_results(spark, launch.cost_musd, valid | dict.fromkeys(invalid))


def test_maps_mission_status_to_binary_label(spark):
    valid = {"SUCCESS": 1, "failure": 0, "Partial Failure": 0, "Prelaunch Failure": 0}
    invalid = ["Success ", "Success\n", "Partial  Failure", "Partial Success", "", None]
    assert_expression_results(
        spark, launch.mission_success, valid | dict.fromkeys(invalid)
    )


def test_payload_class_upper_bounds_are_inclusive(spark):
    small, medium, large, heavy = launch.PAYLOAD_CLASSES
    cases = {
        -1: None,
        0: None,
        3000: small,
        3001: medium,
        10000: medium,
        25000: large,
        25001: heavy,
        None: None,
    }
    assert_expression_results(
        spark,
        lambda value: launch.payload_class_name(launch.payload_class_index(value)),
        cases,
        "int",
    )


def test_risk_bands_use_rounded_score(spark):
    cases = {
        0.9006: "Low",
        0.9004: "Moderate",
        0.75: "High",
        0.5: "Critical",
        None: None,
    }
    assert_expression_results(
        spark, lambda value: risk.risk_band(risk.risk_score(value)), cases, "double"
    )


def test_rounds_half_to_even(spark):
    assert_expression_results(
        spark,
        lambda value: risk.round_half_even(value, 1),
        {0.25: 0.2, 0.75: 0.8, -0.25: -0.2},
        "double",
    )


@pytest.mark.parametrize(
    ("label", "cases"),
    [
        (
            lambda value: risk.predicted_label(value, 0.25),
            {0.75: "Failure", 0.7501: "Success", None: None},
        ),
        (risk.likelier_label, {0.5: "Success", 0.4999: "Failure", None: None}),
        (risk.direction, {1e-9: "increases", 0.0: "decreases", -1.0: "decreases"}),
    ],
)
def test_labels_at_threshold_boundaries(spark, label, cases):
    assert_expression_results(spark, label, cases, "double")


def test_contains_ignore_case_matches_literally_unless_regex_is_enabled(spark):
    cases = {
        "ÉTOILE X.4": [True, True],
        "étoile x-4": [False, True],
        None: [False, False],
    }
    assert_expression_results(
        spark,
        lambda v: F.array(
            *(text.contains_ignore_case(v, "étoile x.4", regex) for regex in (0, 1))
        ),
        cases,
    )
