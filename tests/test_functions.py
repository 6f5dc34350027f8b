"""Example-based tests for the column functions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from hearthline.errors import MissingColumnsError
from hearthline.functions.dates import utc_day, utc_month
from hearthline.functions.features import (
    distance_km,
    guarded_ratio,
    log_price,
    ordinal_code,
    unit_price,
)
from hearthline.functions.hashing import key_hash
from hearthline.functions.numbers import parse_number
from hearthline.functions.statistics import error_metrics, pearson
from hearthline.market import FURNISHING_CODES
from hearthline.operators.localities import median_listing_count
from hearthline.operators.requests import build_model_inputs
from hearthline.queries import inputs
from hearthline.schema import REQUEST_COLUMNS
from hearthline.sources.scratch import create_local_dataframe
from tests.compare import settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Return a helper that checks a column function against an {arguments: expected result} mapping."""

    def assert_results(func, schema: str, cases: dict) -> None:
        input_rows = [key if isinstance(key, tuple) else (key,) for key in cases]
        with settings(spark, {"spark.sql.ansi.enabled": request.param}):
            df = create_local_dataframe(spark, input_rows, schema)
            results = df.select(func(*map(col, df.columns))).collect()
        assert dict(zip(cases, [row[0] for row in results])) == cases

    return assert_results


def test_parse_number_accepts_only_decimal_literals(check):
    valid_cases = {" 9.9e+06 ": 9_900_000.0, "+.5": 0.5, "7.": 7.0, "-0012": -12.0}
    invalid_inputs = [
        None,
        "",
        ".",
        "1,150",
        "850 sqft",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "\t1",
        "1\n",
        "١",
    ]
    check(parse_number, "text string", valid_cases | dict.fromkeys(invalid_inputs))


def test_integer_parsing_truncates_toward_zero(check):
    cases = {
        "2.7": 2,
        "-2.7": -2,
        "1e2": 100,
        "2147483647": 2147483647,
        "2147483648": None,
        "1e999": None,
    }
    check(lambda text: parse_number(text, "int"), "text string", cases)


def test_features(check):
    check(
        guarded_ratio,
        "a int, b int",
        {(3, 0): 3.0, (1, 8): 0.13, (-5, 8): -0.63, (2, None): None},
    )
    check(unit_price, "a double, b double", {(1005.0, 1000.0): 1.01, (1.0, 0.0): None})
    check(log_price, "a double", {10_000_000.0: 16.1181})
    check(
        lambda text: ordinal_code(text, FURNISHING_CODES, 0),
        "a string",
        {"Furnished": 2, "furnished": 0, None: 0},
    )
    distances = {
        (18.975, 72.8258): 0.0,
        (19.975, 72.8258): 111.19,
        (-18.975, -107.1742): 20015.09,
        (None, 72.0): None,
    }
    check(distance_km, "a double, b double", distances)


def test_days_and_months_are_in_utc(check):
    month_end = datetime(2024, 2, 29, 23, 59, 59, 999_999, UTC)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500, UTC)
    check(
        utc_day,
        "at timestamp",
        {month_end: date(2024, 2, 29), pre_epoch: date(1969, 12, 31)},
    )
    check(utc_month, "at timestamp", {month_end: date(2024, 2, 1)})


def test_key_hash_distinguishes_null_positions(spark):
    keys_df = create_local_dataframe(
        spark,
        [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None)],
        "x string, y string",
    )
    assert keys_df.select(key_hash(["x", "y"])).distinct().count() == 5


def test_aggregates(spark):
    rows = [(100.0, 110.0, 1), (200.0, 190.0, 2), (300.0, 330.0, 5), (400.0, 360.0, 9)]
    df = create_local_dataframe(
        spark, rows, "price double, prediction double, locality_listing_count bigint"
    )
    metrics = df.agg(*error_metrics(col("prediction"), col("price")).values()).first()
    assert tuple(metrics) == pytest.approx((25.9808, 22.5, 0.946, 0.0875), abs=1e-4)
    assert tuple(
        df.agg(median_listing_count(), pearson(col("price"), lit(0.1))).first()
    ) == (3, None)


def test_build_model_inputs_casts_types_and_rejects_missing_columns(spark, awkward_dir):
    lookup = inputs.build_lookup(spark, awkward_dir)
    requests_df = inputs.load_requests(spark, awkward_dir).filter("request_id = -1")
    string_df = requests_df.select(
        *[col(name).cast("string") for name in reversed(REQUEST_COLUMNS)]
    )
    assert (
        build_model_inputs(string_df, lookup)
        .toArrow()
        .equals(build_model_inputs(requests_df, lookup).toArrow())
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        build_model_inputs(requests_df.drop("locality", "area", "age"), lookup)
    assert exc_info.value.columns == ["age", "area", "locality"]
