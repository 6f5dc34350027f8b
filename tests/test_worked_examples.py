"""Small test cases with hand-calculated expected results."""

import pytest

from hearthline.queries import market, monitoring, registry, serving
from tests.samples import (
    timestamp_for_day,
    make_listing,
    move,
    make_request,
    make_saved_model,
    version,
    write_tables,
)


def test_market_summary_breaks_ties_at_top_30_locality_cutoff(spark, tmp_path):
    tied_localities = [None, "", "a", "Z", *(f"B{i:02}" for i in range(27))]
    top_listings = [
        make_listing(locality="zz", price="1000", area="100"),
        make_listing(locality="zz", price="4001", area="201"),
    ]
    data_dir = write_tables(
        tmp_path,
        listings=[
            *(make_listing(locality=name) for name in tied_localities),
            *top_listings,
        ],
    )
    top_row, *tied_rows = market.market_summary_refresh(spark, data_dir).collect()
    assert top_row == ("zz", 2, 2501.0, 15.0, 151.0)
    assert [row.locality for row in tied_rows] == ["", *tied_localities[4:], "Z"]


def test_as_of_scoring_follows_model_promotions_and_rollback(spark, tmp_path):
    alias_updates = [(1, 10), (2, 20), (1, 30), (1, 40), (9, 40)]
    data_dir = write_tables(
        tmp_path,
        listings=[make_listing()],
        saved_models=[
            make_saved_model("one", 100.0),
            make_saved_model("two", 0.0, area=2.0),
        ],
        model_versions=[version(1, "one"), version(2, "two")],
        alias_events=[
            move(event_id, "champion", *update)
            for event_id, update in enumerate(alias_updates)
        ],
        score_requests=[
            make_request(day, requested_at=timestamp_for_day(day))
            for day in (9, 10, 19, 20, 20, 35, 40)
        ],
    )
    scored = (
        serving.score_requests_as_of(spark, data_dir).drop("requested_at").collect()
    )
    expected = [
        (9, None, None),
        (10, 1, 100),
        (19, 1, 100),
        (20, 2, 1600),
        (35, 1, 100),
        (40, 9, None),
    ]
    assert sorted(scored) == expected


def test_feature_drift_is_kolmogorov_smirnov_statistic(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        listings=[make_listing(area=area) for area in ("100", "200", "300", "400")],
        score_requests=[
            make_request(i, area=area, age=None)
            for i, area in enumerate([300.0, 500.0, 700.0, None])
        ],
    )
    drift = {
        row[0]: row[1:]
        for row in monitoring.request_feature_drift(spark, data_dir).collect()
    }
    assert drift["area"] == pytest.approx((4, 3, 250, 500, 2 / 3))
    assert (drift["balcony_num"], drift["age"]) == (
        (4, 4, 1, 1, 0),
        (4, 0, 5, None, None),
    )


def test_comparables_share_locality_type_and_bedrooms(spark, tmp_path):
    matching_listings = [
        make_listing(price=price, area="100")
        for price in ("1000", "2000", "5000", "90000")
    ]
    data_dir = write_tables(
        tmp_path,
        listings=[
            *matching_listings,
            make_listing(bedroom_num=3, price="700", area="100"),
            make_listing(property_type="Villa"),
        ],
        score_requests=[
            make_request(1, area=200.0),
            make_request(2, bedroom_num=3, area=0.0),
            make_request(3, locality="Hilltop "),
        ],
    )
    comparables = (
        serving.request_comparables(spark, data_dir).drop("predicted_price").collect()
    )
    assert sorted(comparables) == [
        (1, 4, 35.0, 7000.0),
        (2, 1, 7.0, None),
        (3, 0, None, None),
    ]


def test_price_one_home_applies_form_defaults(spark, tmp_path):
    hilltop_listings = [
        make_listing(title=title, latitude=19.0, longitude=lon)
        for title, lon in (("A", 72.0), ("B", 73.0))
    ]
    data_dir = write_tables(
        tmp_path,
        listings=[
            *hilltop_listings,
            make_listing(locality="Bay", latitude=18.5, longitude=72.25),
            make_listing(locality=None),
        ],
        saved_models=[make_saved_model("run", 0.4, area=1000.0, bedroom_num=600.0)],
        model_versions=[version(1, "run")],
        alias_events=[move(1, "champion", 1)],
    )
    assert serving.price_one_home(spark, data_dir).collect() == [
        (1, "Bay", True, 18.5, 72.25, 801_200.0, 1002.0),
        (2, "Hilltop", True, 19.1, 72.5, 2_402_400.0, 1001.0),
        (3, "Bay", False, 18.5, 72.25, None, None),
    ]


def test_no_home_is_accepted_without_listings(spark, no_listings_dir):
    quotes = (
        serving.price_one_home(spark, no_listings_dir)
        .select("locality", "accepted", "latitude")
        .collect()
    )
    assert quotes == [(None, False, None), (None, False, 19.1), (None, False, None)]
