"""Tests for parsing uploaded CSV, JSON and XLSX files and scoring their rows."""

import json
import math
from pathlib import Path

import pytest

from hearthline import tables
from hearthline.plans.scoring import score_uploads
from hearthline.queries import inputs, serving_sql, streams, uploads
from hearthline.schema import REQUEST_COLUMNS
from hearthline.sources.exports import get_export_folder
from hearthline.sources.landing import LandingFolder
from hearthline.sources.uploads import (
    build_intake_report,
    parse_uploads,
    read_requests,
    extract_request_rows,
    read_uploads,
)
from tests import brute_force, samples
from tests.compare import as_dicts, assert_same_rows, column, run_sql, read_table_rows


def opened(data_dir: str) -> list[tuple[dict, list[dict]]]:
    return [
        brute_force.open_upload(upload)
        for upload in read_table_rows(data_dir, "uploads")
    ]


def priced_rows(data_dir: str, tmp_dir: Path) -> list[dict]:
    """Return the uploaded rows with prices computed by running the reference SQL on equivalent requests."""
    rows = [row for _, upload_rows in opened(data_dir) for row in upload_rows]
    input_tables = {
        name: read_table_rows(data_dir, name)
        for name in ("listings", *inputs.MODEL_TABLES)
    }
    requests = [
        samples.make_request(request_id, **row) for request_id, row in enumerate(rows)
    ]
    scored = run_sql(
        samples.write_tables(tmp_dir, score_requests=requests, **input_tables),
        serving_sql.SCORED_REQUESTS,
    )
    return [
        {**rows[row["request_id"]], "predicted_price": row["predicted_price"]}
        for row in scored.to_pylist()
    ]


def test_intake_report_has_status_for_every_upload(spark, data_dir):
    assert_same_rows(
        uploads.upload_intake_report(spark, data_dir),
        [report for report, _ in opened(data_dir)],
    )


@pytest.mark.parametrize(
    ("query", "file_format"),
    [
        (uploads.read_csv_uploads, "csv"),
        (uploads.read_json_uploads, "json"),
        (uploads.read_workbook_uploads, "xlsx"),
    ],
)
def test_rows_are_parsed_and_cast(spark, data_dir, query, file_format):
    expected = [
        row
        for report, rows in opened(data_dir)
        if report["file_format"] == file_format
        for row in rows
    ]
    assert_same_rows(query(spark, data_dir), expected, tolerance=0)


def test_upload_scoring_matches_request_scoring(spark, data_dir, tmp_path):
    assert_same_rows(
        uploads.score_uploads(spark, data_dir), priced_rows(data_dir, tmp_path)
    )


def test_stream_writes_one_receipt_per_upload(spark, data_dir, tmp_path):
    by_upload = brute_force.group_rows(priced_rows(data_dir, tmp_path), "upload_id")
    expected = []
    for report, rows in opened(data_dir):
        prices = [
            price
            for price in column(by_upload[report["upload_id"]], "predicted_price")
            if price is not None
        ]
        totals = {
            "priced_rows": len(prices),
            "total_predicted_price": math.fsum(prices) if prices else None,
        }
        receipt = {
            "upload_id": report["upload_id"],
            "status": report["status"],
            "row_count": len(rows),
        }
        expected.append(receipt | totals)
    assert_same_rows(streams.stream_score_uploads(spark, data_dir), expected)


def test_accepted_uploads_are_exported_to_csv_with_all_columns(spark, awkward_dir):
    namespace = inputs.namespace_with_tables(spark, awkward_dir, *inputs.MODEL_TABLES)
    uploads_df = read_uploads(
        inputs.restore_uploads(inputs.table(spark, awkward_dir, "uploads"))
    )
    scored = as_dicts(
        score_uploads(
            namespace, uploads_df, inputs.build_lookup(spark, awkward_dir)
        ).orderBy("row_no")
    )
    reports = [report for report, _ in opened(awkward_dir)]
    assert_same_rows(namespace.read(tables.UPLOAD_INTAKE).drop("file_name"), reports)

    export_dir = Path(
        get_export_folder(namespace, tables.UPLOAD_PREDICTIONS_CSV).removeprefix(
            "file:"
        )
    )
    exports = {
        int(path.stem): brute_force.parse_csv_records(path.read_bytes().decode())
        for path in export_dir.iterdir()
    }
    assert set(exports) == {
        report["upload_id"] for report in reports if report["status"] == "ok"
    }
    for upload_id, (header, *records) in exports.items():
        assert header[-1] == "predicted_price" and all(
            len(record) == len(header) for record in records
        )
        prices = [
            row["predicted_price"] for row in scored if row["upload_id"] == upload_id
        ]
        assert [record[-1] and float(record[-1]) for record in records] == prices

    plain_csv = next(
        upload
        for upload in read_table_rows(awkward_dir, "uploads")
        if upload["file_name"] == "plain.csv"
    )
    source_records = brute_force.parse_csv_records(plain_csv["file_bytes"].decode())
    assert [record[:-1] for record in exports[plain_csv["upload_id"]]] == source_records


def test_files_in_unpartitioned_folders_get_unique_upload_ids(spark, tmp_path):
    for name in ("2024/homes.json", "2024/more.json", "upload_id=7/homes.json"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(json.dumps([samples.DEFAULT_HOME_FEATURES]))
    ids = column(read_requests(LandingFolder(spark, str(tmp_path))), "upload_id")
    assert len(set(ids)) == 3 and 7 in ids


def test_intake_report_includes_hidden_and_empty_files(spark, tmp_path):
    csv_text = samples.csv_text(
        [
            REQUEST_COLUMNS,
            [samples.DEFAULT_HOME_FEATURES[name] for name in REQUEST_COLUMNS],
        ]
    )
    files = {
        "_a.csv": csv_text,
        ".b.json": json.dumps([samples.DEFAULT_HOME_FEATURES] * 2),
        "empty.csv": "",
        "_in/.c/d é+%20.csv": csv_text,
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    report_df = build_intake_report(
        parse_uploads(read_uploads(LandingFolder(spark, str(tmp_path))))
    )
    results_by_file = {
        row.file_name: (row.status, row.row_count) for row in report_df.collect()
    }
    assert results_by_file == dict(
        zip(files, [("ok", 1), ("ok", 2), ("unreadable", None), ("ok", 1)])
    )


def test_json_with_any_trailing_text_is_unreadable(spark):
    documents = [
        json.dumps([samples.DEFAULT_HOME_FEATURES]),
        json.dumps(
            {
                name: {"0": value}
                for name, value in samples.DEFAULT_HOME_FEATURES.items()
            }
        ),
    ]
    # Synthetic suffixes that make the JSON malformed.
    suffixes = [
        ",null] not json at all",
        ",null]",
        ",[]]",
        ",{}]",
        ',[{"a":null}]]',
        ',{"a":null}]',
    ]
    suffixes += ["]", ",", " x", "[]"]
    payloads = [
        document + suffix for document in documents for suffix in [" \n", *suffixes]
    ]
    uploads_df = samples.create_df(
        spark,
        "uploads",
        [samples.make_upload(i, "a.json", text) for i, text in enumerate(payloads)],
    )
    statuses = column(
        build_intake_report(parse_uploads(uploads_df)).orderBy("upload_id"), "status"
    )
    assert statuses == ["ok", *["unreadable"] * len(suffixes)] * 2


def test_parsed_upload_has_one_unpadded_row_per_record(spark):
    csv_text = samples.csv_text([REQUEST_COLUMNS, *[[i] for i in range(500)]])
    rows = parse_uploads(
        samples.create_df(spark, "uploads", [samples.make_upload(1, "a.csv", csv_text)])
    ).collect()
    assert [(row.row_no, len(row.cells)) for row in rows] == [
        (0, 11),
        *[(row_no, 1) for row_no in range(1, 501)],
    ]


def test_parses_xlsx_formula_error_rich_text_and_sparse_cells(spark):
    rich_text = "<r><t>Hill</t></r><r><t>top_x000D_</t></r><rPh><t>hint</t></rPh>"
    cells = (
        '<c><f>400*2</f><v>800</v></c><c t="e"><v>#N/A</v></c><c s="3"/><c t="str"><v>4</v></c>'
        f'<c r="H9" t="str"><f>X</f><v>Furnished</v></c><c t="inlineStr"><is>{rich_text}</is></c>'
    )
    content = samples.make_workbook(
        [REQUEST_COLUMNS],
        extra_rows=f'<row r="5"><c r="A5" s="1"/></row><row>{cells}</row>',
    )
    uploads_df = samples.create_df(
        spark, "uploads", [samples.make_upload(1, "a.xlsx", content)]
    )
    (row,) = extract_request_rows(parse_uploads(uploads_df)).collect()
    assert row[1:13] == (
        1,
        800.0,
        None,
        None,
        4,
        None,
        None,
        None,
        "Furnished",
        "Hilltop\r",
        None,
        None,
    )


def test_large_column_oriented_json_keeps_rows_aligned(spark):
    num_rows = 30_000
    document = {name: {str(i): i for i in range(num_rows)} for name in REQUEST_COLUMNS}
    document["age"] = {str(i): i for i in reversed(range(0, num_rows, 2))}
    uploads_df = samples.create_df(
        spark, "uploads", [samples.make_upload(1, "long.json", json.dumps(document))]
    )
    rows = (
        extract_request_rows(parse_uploads(uploads_df))
        .select("row_no", "area", "age")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [
        (i + 1, float(i), None if i % 2 else i) for i in range(num_rows)
    ]


def test_malformed_or_extreme_json_does_not_fail_job(spark):
    valid_json = json.dumps([samples.DEFAULT_HOME_FEATURES])
    # Synthetic edge cases and malformed values.
    areas = [
        "1e999",
        "9" * 400,
        "-0",
        "1E-400",
        "0." + "3" * 60,
        '"\\u0039"',
        '"\\ud83d"',
        "[" * 200 + "]" * 200,
    ]
    areas += [
        "01",
        "+1",
        ".5",
        "1.",
        "'1'",
        "1 /* one */",
        "1,",
        '"\t"',
        '"\\x39"',
        "[" * 900,
    ]
    payloads = [
        *(valid_json.replace("800.0", area) for area in areas),
        *(valid_json[:end] for end in range(0, len(valid_json), 7)),
    ]
    files = [samples.make_upload(i, "a.json", text) for i, text in enumerate(payloads)]
    parsed_df = parse_uploads(samples.create_df(spark, "uploads", files))
    expected = list(map(brute_force.open_upload, files))
    assert_same_rows(
        build_intake_report(parsed_df).drop("file_name"),
        [report for report, _ in expected],
    )
    assert_same_rows(
        extract_request_rows(parsed_df).drop("as_written"),
        [row for _, rows in expected for row in rows],
        0,
    )
