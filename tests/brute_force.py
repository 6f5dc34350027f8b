"""Single-machine Python reference implementations of the library's Spark computations."""

import csv
import io
import json
import math
import re
import statistics
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Sequence
from xml.dom import minidom

import numpy as np

from hearthline.schema import LISTING_COLUMNS, REQUEST_TYPES

DECIMAL = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)


def group_rows(rows: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def parse_csv_records(text: str) -> list[list[str | None]]:
    reader = csv.reader(
        io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline=""), strict=True
    )
    return [[field or None for field in record] for record in reader if record]


def parse_raw_rows(files: Iterable[dict]) -> list[dict]:
    return [
        {
            **dict.fromkeys(LISTING_COLUMNS),
            **dict(zip(LISTING_COLUMNS, record)),
            "_source_file": file["file_path"],
        }
        for file in files
        for record in parse_csv_records(file["csv_text"])[1:]
    ]


def infer_narrowest_type(values: Iterable[str | None]) -> str:
    non_null = [value for value in values if value is not None]
    all_integers = non_null and all(
        re.fullmatch(r"[+-]?[0-9]+", text) for text in non_null
    )
    for data_type, bits in (("int", 31), ("bigint", 63)):
        if all_integers and all(-(2**bits) <= int(text) < 2**bits for text in non_null):
            return data_type
    if non_null and all(
        DECIMAL.fullmatch(text) or text in ("NaN", "Infinity", "-Infinity")
        for text in non_null
    ):
        return "double"
    return "string"


def open_upload(upload: dict) -> tuple[dict, list[dict]]:
    """Return the upload's intake report row and, if it is accepted, its typed data rows."""
    _, dot, extension = upload["file_name"].lower().rpartition(".")
    reader = (
        {"csv": _read_csv, "json": _read_json, "xlsx": _read_workbook}.get(extension)
        if dot
        else None
    )
    report = {
        "upload_id": upload["upload_id"],
        "file_format": extension if reader else None,
    }
    try:
        header, *records = reader(upload["file_bytes"])
    except (TypeError, ValueError, AttributeError, csv.Error, zipfile.BadZipFile):
        status = "unreadable" if reader else "unsupported"
        return {
            **report,
            "status": status,
            "missing_columns": None,
            "row_count": None,
        }, []

    missing = sorted(set(REQUEST_TYPES) - set(header))
    report |= {
        "status": "missing_columns" if missing else "ok",
        "missing_columns": missing,
        "row_count": len(records),
    }
    rows = [
        {"upload_id": upload["upload_id"], "row_no": row_no}
        | {
            name: _cast_value(
                dict(enumerate(record)).get(header.index(name)), data_type
            )
            for name, data_type in REQUEST_TYPES.items()
        }
        for row_no, record in enumerate([] if missing else records, 1)
    ]
    return report, rows


def _cast_value(value: object, data_type: str) -> object:
    if data_type == "string":
        return value if isinstance(value, str) else None
    if not DECIMAL.fullmatch(str(value)) or not math.isfinite(
        number := float(str(value))
    ):
        return None
    if data_type == "double":
        return number
    return int(number) if -(2**31) <= int(number) < 2**31 else None


def _read_csv(content: bytes) -> list[list]:
    return parse_csv_records(content.decode())


def _read_json(content: bytes) -> list[list]:
    document = json.loads(content.decode())
    if isinstance(document, dict):
        rows_by_index = defaultdict(dict)
        for name, cells in document.items():
            for index, value in cells.items():
                rows_by_index[int(index)][name] = value
        header, records = list(document), [
            rows_by_index[index] for index in sorted(rows_by_index)
        ]
    else:
        header, records = (
            list({name: None for record in document for name, _ in record.items()}),
            document,
        )
    return [header, *([record.get(name) for name in header] for record in records)]


def _read_workbook(content: bytes) -> list[list]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(path: str, tag: str) -> list:
        return minidom.parseString(
            archive.read(f"xl/{path.removeprefix('/xl/')}")
        ).getElementsByTagName(tag)

    def get_text(node: minidom.Element, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    rels = [
        dict(rel.attributes.items())
        for rel in read_elements("_rels/workbook.xml.rels", "Relationship")
    ]
    first_sheet_id = read_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    shared_strings = [
        get_text(item, "t")
        for rel in rels
        if "shared" in rel["Type"]
        for item in read_elements(rel["Target"], "si")
    ]
    readers = {
        "s": lambda cell: shared_strings[int(get_text(cell, "v"))],
        "inlineStr": lambda cell: get_text(cell, "t"),
        "b": lambda cell: True,
        "": lambda cell: float(get_text(cell, "v")),
    }
    column_letters = [
        f"{prefix}{chr(code)}"
        for prefix in ("", "A")
        for code in range(ord("A"), ord("Z") + 1)
    ]
    rows = []
    for row in read_elements(
        next(rel["Target"] for rel in rels if rel["Id"] == first_sheet_id), "row"
    ):
        cells = {
            c.getAttribute("r").rstrip("0123456789"): readers[c.getAttribute("t")](c)
            for c in row.childNodes
        }
        if non_empty_cells := {
            letter: value for letter, value in cells.items() if value != ""
        }:
            rows.append([non_empty_cells.get(letter) for letter in column_letters])
    return rows or [[]]


def clip(values: Sequence[float]) -> tuple[list[float], int]:
    """Apply iterative three-sigma clipping. Return the remaining values and how many iterations removed outliers."""
    remaining, iterations = list(values), 0
    while len(set(remaining)) > 1:
        mean, threshold = statistics.fmean(remaining), 3 * statistics.stdev(remaining)
        inliers = [value for value in remaining if abs(value - mean) <= threshold]
        if len(inliers) == len(remaining):
            break
        remaining, iterations = inliers, iterations + 1
    return remaining, iterations


def replay_gate(runs: Iterable[dict]) -> list[dict]:
    valid_runs = [
        run
        for run in runs
        if run["test_rmse"] is not None and math.isfinite(run["test_rmse"])
    ]
    runs_by_job = group_rows(valid_runs, "model_name", "job_run_id").values()
    best_runs = [
        min(job_runs, key=lambda run: (run["test_rmse"], run["run_id"]))
        for job_runs in runs_by_job
    ]
    outcomes = []
    for model_name, history in group_rows(best_runs, "model_name").items():
        history.sort(key=lambda run: (run["started_at"], run["run_id"]))
        for tolerance_pct in (0, 2, 5):
            champions = history[:1]
            for run in history[1:]:
                if run["test_rmse"] <= champions[-1]["test_rmse"] * (
                    1 + tolerance_pct / 100
                ):
                    champions.append(run)
            outcomes.append(
                {
                    "model_name": model_name,
                    "tolerance_pct": tolerance_pct,
                    "promotions": len(champions),
                    "rejections": len(history) - len(champions),
                    "champion_run_id": champions[-1]["run_id"],
                    "champion_rmse": champions[-1]["test_rmse"],
                    "best_rmse": min(run["test_rmse"] for run in history),
                }
            )
    return outcomes


def fit_ridge(
    features: np.ndarray, prices: np.ndarray, alpha: float
) -> tuple[float, np.ndarray, float]:
    """Fit ridge regression by least squares with the penalty as extra rows. Return the intercept, weights and loss."""
    feature_means = features.mean(axis=0)
    num_features = features.shape[1]
    design = np.vstack(
        [features - feature_means, math.sqrt(alpha) * np.eye(num_features)]
    )
    target = np.concatenate([prices - prices.mean(), np.zeros(num_features)])
    weights = np.linalg.lstsq(design, target, rcond=1e-12)[0]
    return (
        float(prices.mean() - feature_means @ weights),
        weights,
        float(((design @ weights - target) ** 2).sum()),
    )


def metrics(predictions: np.ndarray, prices: np.ndarray) -> dict[str, float | None]:
    errors = predictions - prices
    return {
        "test_rmse": math.sqrt((errors**2).mean()),
        "test_mae": float(abs(errors).mean()),
        "test_r2": (
            float(1 - (errors**2).mean() / prices.var())
            if len(set(prices)) > 1
            else None
        ),
        "test_mape": float(abs(errors / prices).mean()),
    }
