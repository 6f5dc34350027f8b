"""Test full refreshes, resumed refreshes and incremental merges of the medallion layers."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, pmod

from hearthline import tables
from hearthline.errors import (
    PrimaryKeyViolationError,
    MissingColumnsError,
    MissingTable,
)
from hearthline.functions.hashing import key_hash
from hearthline.operators import cleaning
from hearthline.operators.keys import resolve_id_collisions
from hearthline.plans import refresh
from hearthline.plans.incremental import merge_into_gold, merge_into_silver
from hearthline.queries import layers, layers_sql
from hearthline.schema import LISTING_KEY
from hearthline.sources.landing import LandingFolder
from hearthline.sources.namespace import Namespace
from hearthline.sources.scratch import create_local_dataframe
from tests import samples
from tests.brute_force import group_rows
from tests.compare import as_dicts, assert_same_rows, column, run_sql
from tests.crashes import SimulatedCrash, crash_before_publishing


@pytest.fixture
def source(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    listings = [*samples.generate_listings(60), samples.make_listing(age="old")]
    (tmp_path / "landing" / "feed.csv").write_text(samples.make_listings_csv(listings))
    return LandingFolder(spark, str(tmp_path / "landing"))


@pytest.fixture
def colliding_ids(monkeypatch):
    """Force collisions by limiting the initial house_id hash to four values."""
    monkeypatch.setattr(
        cleaning, "key_hash", lambda columns: pmod(key_hash(columns), lit(4))
    )


def test_interrupted_refresh_resumes_at_first_incomplete_table(namespace, source):
    with crash_before_publishing(tables.SILVER), pytest.raises(SimulatedCrash):
        refresh.refresh_tables(namespace, source, job_id="nightly")
    assert refresh.get_refresh_status(namespace).collect() == [
        ("raw", 61, 1),
        ("bronze", 61, 1),
    ]

    for _ in range(2):
        refresh.refresh_tables(namespace, source, job_id="nightly")
        status = as_dicts(refresh.get_refresh_status(namespace))
        assert column(status, "attempt") == [1, 1, 2, 2, 2, 2, 2]
        assert column(status, "row_count")[:4] == [61, 61, 60, 60]


def test_new_job_rebuilds_same_rows_without_affecting_other_namespaces(
    namespace, source, tmp_path
):
    other_namespace = Namespace(namespace.spark, str(tmp_path / "other"))
    refresh.refresh_tables(namespace, source, refresh.LAYERS)
    first_run_rows = as_dicts(namespace.read(tables.GOLD))
    refresh.refresh_tables(namespace, source, refresh.LAYERS)

    gold_snapshot = namespace.snapshot(tables.GOLD)
    assert_same_rows(namespace.read(tables.GOLD), first_run_rows, tolerance=0)
    assert (gold_snapshot.version, gold_snapshot.primary_key) == (
        2,
        ["house_id"],
    ) and gold_snapshot.description
    with pytest.raises(MissingTable):
        refresh.refresh_gold(other_namespace)


def test_strict_typing_reports_invalid_value_and_skips_downstream_tasks(
    namespace, source
):
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="cannot read 'old' as age in feed.csv"
    ):
        refresh.refresh_tables(namespace, source, strict=True)
    assert column(refresh.get_refresh_status(namespace), "table_name") == ["raw"]

    refresh.refresh_bronze(namespace)
    assert column(refresh.refresh_quarantine(namespace), "violations") == [["age"]]


def test_strict_typing_accepts_nulls_and_fractions(spark):
    raw_df = samples.create_df(
        spark, "listings", [samples.make_listing(price=None, bedroom_num=2.5)]
    )
    assert cleaning.conform_to_bronze_schema(raw_df, strict=True).select(
        "price", "bedroom_num"
    ).collect() == [(None, 2)]
    with pytest.raises(MissingColumnsError, match="area, title"):
        cleaning.conform_to_bronze_schema(raw_df.drop("title", "area"))


def test_summaries_are_stored_in_descending_order(namespace, source):
    refresh.refresh_tables(namespace, source)
    for table, metric_index in (
        (tables.BY_LOCALITY, 1),
        (tables.BY_PROPERTY_TYPE, 1),
        (tables.CORRELATIONS, -1),
    ):
        magnitudes = [
            abs(row[metric_index] or 0) for row in namespace.read(table).collect()
        ]
        assert len(magnitudes) > 1 and magnitudes == sorted(magnitudes, reverse=True)


def test_gold_is_not_published_when_silver_has_duplicate_ids(namespace, source):
    refresh.refresh_tables(namespace, source, refresh.LAYERS)
    namespace.append(tables.SILVER, namespace.read(tables.SILVER).limit(1))
    for task in (refresh.refresh_gold, merge_into_gold):
        with pytest.raises(PrimaryKeyViolationError):
            task(namespace)
    assert namespace.read(tables.GOLD).count() == 60


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (layers.silver_upsert, layers_sql.SILVER_ROWS),
        (layers.gold_upsert, layers_sql.NAMED_GOLD_ROWS),
    ],
    ids=["silver", "gold"],
)
def test_merge_matches_full_refresh_and_reports_change_types(
    spark, data_dir, query, definition
):
    baseline = run_sql(
        data_dir,
        definition,
        listings="_ingested_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'",
    )
    baseline_by_key = dict(group_rows(baseline.to_pylist(), *LISTING_KEY))
    expected = [
        {
            **row,
            "change_type": (
                "inserted"
                if key not in baseline_by_key
                else "unchanged" if baseline_by_key[key] == [row] else "updated"
            ),
        }
        for key, (row,) in group_rows(
            run_sql(data_dir, definition).to_pylist(), *LISTING_KEY
        ).items()
    ]
    assert_same_rows(query(spark, data_dir).drop("house_id"), expected, tolerance=0)


def test_small_update_writes_only_changed_rows(spark, namespace):
    listings = samples.generate_listings(3200)
    silver_df = cleaning.to_silver(
        cleaning.conform_to_bronze_schema(
            samples.create_df(spark, "listings", listings)
        )
    )
    assert (
        len(namespace.overwrite(tables.SILVER, silver_df.repartition(32)).inputFiles())
        == 32
    )

    merge_into_silver(
        namespace,
        samples.create_df(
            spark, "listings", [{**row, "city": "A"} for row in listings[::100]]
        ),
    )
    all_written_df = spark.read.parquet(
        namespace.path(tables.SILVER, "data"), recursiveFileLookup=True
    )
    assert all_written_df.count() == 3200 + 32
    assert sorted(namespace.read(tables.SILVER).groupBy("city").count().collect()) == [
        ("A", 32),
        ("Port", 3168),
    ]


@pytest.mark.usefixtures("colliding_ids")
def test_ids_stay_unique_and_stable_when_hashes_collide(namespace):
    existing = samples.generate_listings(3)
    updated = [{**row, "city": "A"} for row in existing]
    incoming_df = samples.create_df(
        namespace.spark, "listings", [*updated, *samples.generate_listings(9, seed=1)]
    )
    merge_into_silver(
        namespace, samples.create_df(namespace.spark, "listings", existing)
    )
    ids_before = dict(
        namespace.read(tables.SILVER).select("title", "house_id").collect()
    )

    assert (
        sorted(column(merge_into_silver(namespace, incoming_df), "change_type"))
        == ["inserted"] * 9 + ["updated"] * 3
    )
    ids_after = dict(
        namespace.read(tables.SILVER).select("title", "house_id").collect()
    )
    assert (
        len(set(ids_after.values())) == 12 and ids_before.items() <= ids_after.items()
    )
    assert (
        len(
            set(
                column(
                    refresh.publish_silver(
                        namespace, cleaning.conform_to_bronze_schema(incoming_df)
                    ),
                    "house_id",
                )
            )
        )
        == 12
    )


def test_resolve_id_collisions_rejects_duplicate_keys(spark):
    with pytest.raises(PrimaryKeyViolationError):
        resolve_id_collisions(
            create_local_dataframe(
                spark, [(1, None), (1, None)], "id bigint, name string"
            ),
            "id",
            ["name"],
        )


def test_merges_are_atomic_and_idempotent(namespace):
    existing_df, incoming_df = (
        samples.create_df(
            namespace.spark, "listings", samples.generate_listings(30, seed)
        )
        for seed in (0, 1)
    )
    merge_into_silver(namespace, existing_df)
    merge_into_gold(namespace)
    for table, merge in (
        (tables.SILVER, lambda: merge_into_silver(namespace, incoming_df)),
        (tables.GOLD, lambda: merge_into_gold(namespace)),
    ):
        with crash_before_publishing(table), pytest.raises(SimulatedCrash):
            merge()
        assert namespace.read(table).count() == 30
        assert merge().count() >= 30 and merge().count() == 0
        assert namespace.read(table).count() == 60
        assert (
            sum(
                column(
                    refresh.get_current_lookup(namespace).summary,
                    "locality_listing_count",
                )
            )
            == 60
        )
