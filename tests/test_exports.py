"""Tests for CSV exports and Spark catalog registration."""

import random
import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from hearthline import tables
from hearthline.plans import refresh
from hearthline.sources.exports import export_csv, get_export_folder
from hearthline.sources.landing import LandingFolder
from hearthline.sources.scratch import create_local_dataframe
from tests import brute_force, samples
from tests.compare import assert_same_rows
from tests.samples import BOM, INF, NAN


def test_csv_export_round_trips_edge_case_strings_and_numbers(namespace):
    rng = random.Random(0)
    tokens = [
        "a",
        "é",
        "🏠",
        " ",
        "\t",
        ",",
        '"',
        "\n",
        "\r",
        "\r\n",
        "\\",
        "#",
        "\0",
        BOM,
        "NaN",
        "null",
    ]
    numbers = [None, NAN, INF, -INF, 5e-324, 1.7976931348623157e308, 0.1 + 0.2, 2e23]
    rows = [
        (
            row_id,
            *("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(2)),
            rng.choice([*numbers, rng.uniform(0, 1e9)]),
        )
        for row_id in range(5000)
    ]
    df = create_local_dataframe(
        namespace.spark, rows, "id bigint, first string, second string, value double"
    )
    export_csv(namespace, "export", df.limit(3))
    exported_df = export_csv(namespace, "export", df.repartition(3))

    expected = [
        (row_id, first or None, second or None, value)
        for row_id, first, second, value in rows
    ]
    assert_same_rows(
        exported_df, [dict(zip(df.columns, row)) for row in expected], tolerance=0
    )

    files = Path(get_export_folder(namespace, "export").removeprefix("file:")).glob(
        "*.csv"
    )
    records_per_file = [
        brute_force.parse_csv_records(path.read_bytes().decode()) for path in files
    ]
    assert [records[0] for records in records_per_file] == [df.columns] * 3
    text_rows = sorted(
        (int(record[0]), *record[1:3])
        for records in records_per_file
        for record in records[1:]
    )
    assert text_rows == [row[:3] for row in expected]


@pytest.fixture
def cataloged(spark, namespace):
    database = f"spark_catalog.homes_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    return replace(namespace, database=database)


def test_catalog_table_stays_in_sync_after_each_write(spark, cataloged):
    name = f"{cataloged.database}.things"
    cataloged.overwrite(
        "things",
        create_local_dataframe(spark, [(1,)], "id int"),
        ["id"],
        "It's \\ here.",
    )
    assert spark.table(name).collect() == [(1,)]

    cataloged.append(
        "things", create_local_dataframe(spark, [(2, "new")], "id int, note string")
    )
    assert sorted(spark.sql(f"SELECT id, note FROM {name}").collect()) == [
        (1, None),
        (2, "new"),
    ]
    cataloged.upsert(
        "things",
        create_local_dataframe(spark, [(1, "set")], "id int, note string"),
        ["id"],
    )
    assert sorted(spark.table(name).collect()) == [(1, "set"), (2, "new")]
    assert spark.catalog.getTable(name).description == "It's \\ here."
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())["primary_key"] == "id"
    )

    cataloged.overwrite(
        "things", create_local_dataframe(spark, [(0.5,)], "note double")
    )
    assert (spark.table(name).dtypes, spark.table(name).collect()) == (
        [("note", "double")],
        [(0.5,)],
    )


def test_overwrite_preserves_data_of_managed_table_with_same_name(spark, cataloged):
    create_local_dataframe(spark, [("old",)], "note string").write.saveAsTable(
        f"{cataloged.database}.things"
    )
    cataloged.overwrite("things", create_local_dataframe(spark, [(1,)], "id int"))
    names = sorted(table.name for table in spark.catalog.listTables(cataloged.database))
    assert [
        spark.table(f"{cataloged.database}.{name}").collect() for name in names
    ] == [[(1,)], [("old",)]]


def test_tasks_share_tables_by_catalog_name(spark, cataloged, tmp_path):
    listings = [
        samples.make_listing(title=title, price=price)
        for title, price in (("A", "100"), ("B", "250"), ("C", "0"))
    ]
    for num_rows in (1, 3):
        (tmp_path / f"{num_rows}.csv").write_text(
            samples.make_listings_csv(listings[:num_rows])
        )
        refresh.refresh_tables(
            cataloged, LandingFolder(spark, str(tmp_path / f"{num_rows}.csv"))
        )
    table_stats = {
        row.table_name: (row.row_count, row.total)
        for row in refresh.describe_tables(cataloged).collect()
    }
    assert [table_stats[table] for table in refresh.LAYERS] == [
        (3, None),
        (3, None),
        (2, 350.0),
        (2, 350.0),
    ]
    assert (
        table_stats[tables.BY_LOCALITY] == (1, 2.0)
        and spark.table(f"{cataloged.database}.gold").count() == 2
    )
    assert cataloged.model_name == f"{cataloged.database}.price_model"


def test_resumed_job_repairs_stale_catalog_after_crash(spark, cataloged, tmp_path):
    (tmp_path / "feed.csv").write_text(
        samples.make_listings_csv(samples.generate_listings(5))
    )
    source = LandingFolder(spark, str(tmp_path / "feed.csv"))
    cataloged.overwrite(tables.RAW, samples.create_df(spark, "listings", []))
    refresh.refresh_tables(
        replace(cataloged, database=None), source, [tables.RAW], job_id="nightly"
    )
    refresh.refresh_tables(
        cataloged, source, [tables.RAW, tables.BRONZE], job_id="nightly"
    )
    assert spark.table(f"{cataloged.database}.bronze").count() == 5
