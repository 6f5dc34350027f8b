"""End-to-end tests for the command-line interface."""

import json

import pytest

from hearthline import tables
from hearthline.cli import main
from tests import samples
from tests.compare import column


@pytest.fixture
def command(namespace):
    return lambda *args: main([*map(str, args), "--namespace", namespace.root])


def test_pipeline_runs_end_to_end_as_separate_commands(
    namespace, command, tmp_path, capsys
):
    (tmp_path / "feed.csv").write_text(
        samples.make_listings_csv(
            [*samples.generate_listings(200), samples.make_listing(age=-1)]
        )
    )
    (tmp_path / "homes.json").write_text(json.dumps([samples.DEFAULT_HOME_FEATURES]))
    samples.write_tables(
        tmp_path,
        listings=samples.generate_listings(20, seed=1),
        score_requests=[samples.make_request(1)] * 2,
    )

    assert command("train") == 1 and "MissingTable" in capsys.readouterr().err
    assert command("refresh") == 1 and "--source" in capsys.readouterr().err
    for args in (
        ["refresh", "--source", tmp_path / "feed.csv", "--only", "raw", "bronze"],
        ["refresh", "--only", "silver", "gold"],
        ["quarantine"],
        ["merge", "--source", tmp_path / "listings.parquet"],
        ["compact", "gold"],
        ["train", "--families", "linear_regression", "ridge_regression"],
        ["register"],
        ["promote"],
        ["score-requests", "--source", tmp_path / "score_requests.parquet"],
        ["score-requests", "--source", tmp_path / "score_requests.parquet", "--csv"],
        ["score-forms", "--source", tmp_path / "score_requests.parquet"],
        ["score-uploads", "--source", tmp_path / "homes.json"],
    ):
        assert command(*args) == 0

    assert [
        namespace.read(table).count() for table in (tables.GOLD, tables.QUARANTINE)
    ] == [220, 1]
    (price,) = column(namespace.read(tables.PREDICTIONS), "predicted_price")
    assert column(namespace.read(tables.PREDICTIONS_CSV), "predicted_price") == [price]
    assert column(namespace.read(tables.FORM_PREDICTIONS), "predicted_price") == [
        round(price)
    ]
    (predictions_csv,) = column(
        namespace.read(tables.UPLOAD_PREDICTIONS_CSV), "csv_text"
    )
    assert float(predictions_csv.rpartition(",")[2]) == price > 0
    capsys.readouterr()
    assert (
        command(
            "price-home",
            *(
                f"--{name}={value}"
                for name, value in samples.DEFAULT_HOME_FEATURES.items()
            ),
        )
        == 0
    )
    assert float(capsys.readouterr().out.splitlines()[3].split("|")[5]) == round(price)
    assert (
        command("promote", "--tolerance", "-0.5") == 1
        and "GateFailed" in capsys.readouterr().err
    )


def test_streams_process_available_data_and_terminate(namespace, command, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "feed.csv").write_text(
        samples.make_listings_csv(samples.generate_listings(12) * 2)
    )
    assert (
        command("stream", "raw", "--source", tmp_path / "landing")
        == command("stream", "bronze")
        == 0
    )
    assert [namespace.read(table).count() for table in (tables.RAW, tables.BRONZE)] == [
        24,
        12,
    ]


def test_audit_reports_only_malformed_files(spark, tmp_path, capsys):
    (tmp_path / "sound.csv").write_text(
        samples.make_listings_csv([samples.make_listing()])
    )
    (tmp_path / "ragged.csv").write_text(samples.make_listings_csv([]) + "short,1\n")
    assert main(["audit", "--source", str(tmp_path)]) == 0
    stdout = capsys.readouterr().out
    assert "ragged.csv" in stdout and "sound.csv" not in stdout


def test_runs_query_by_name(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "cleaning_rule_funnel",
                "--source",
                small_dir,
                "--output",
                str(tmp_path / "funnel"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "funnel")).count() == 12
