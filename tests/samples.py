"""Builders for small input tables and files. All listings, requests, files and models are synthetic test data."""

import csv
import io
import json
import math
import random
import zipfile
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hearthline.schema import (
    LISTING_COLUMNS,
    LISTING_TYPES,
    REQUEST_COLUMNS,
    REQUEST_TYPES,
)

PROD_MODEL_NAME = "estate.prod.price_model"
NAN, INF = math.nan, math.inf
BOM = "\N{BYTE ORDER MARK}"
NBSP = "\N{NO-BREAK SPACE}"

_TEXT = pa.string()
_DOUBLE = pa.float64()
_INT = pa.int32()
_LONG = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")
_ARROW_TYPES = {"string": _TEXT, "double": _DOUBLE, "int": _INT}
_NODE_TYPE = pa.struct(
    {
        "tree": _INT,
        "node": _INT,
        "feature": _TEXT,
        "threshold": _DOUBLE,
        "leaf": _DOUBLE,
    }
)
SCHEMAS = {
    "listings": {
        **{name: _ARROW_TYPES[dtype] for name, dtype in LISTING_TYPES.items()},
        **{
            "price": _TEXT,
            "area": _TEXT,
            "bedroom_num": _DOUBLE,
            "_source_file": _TEXT,
            "_ingested_at": _INSTANT,
        },
    },
    "listing_files": {"file_path": _TEXT, "landed_at": _INSTANT, "csv_text": _TEXT},
    "score_requests": {
        "request_id": _LONG,
        "requested_at": _INSTANT,
        **{name: _ARROW_TYPES[dtype] for name, dtype in REQUEST_TYPES.items()},
    },
    "uploads": {
        "upload_id": _LONG,
        "file_name": _TEXT,
        "uploaded_at": _INSTANT,
        "file_bytes": pa.binary(),
    },
    "training_runs": {
        **{
            "run_id": _TEXT,
            "job_run_id": _LONG,
            "model_name": _TEXT,
            "model_family": _TEXT,
            "started_at": _INSTANT,
        },
        **dict.fromkeys(["test_rmse", "test_mae", "test_r2", "test_mape"], _DOUBLE),
    },
    "model_versions": {
        **{
            "model_name": _TEXT,
            "version": _LONG,
            "run_id": _TEXT,
            "registered_at": _INSTANT,
        },
        **{"model_family": _TEXT, "test_rmse": _TEXT},
    },
    "alias_events": {
        "event_id": _LONG,
        "model_name": _TEXT,
        "alias_name": _TEXT,
        "version": _LONG,
        "set_at": _INSTANT,
    },
    "saved_models": {
        "run_id": _TEXT,
        "intercept": _DOUBLE,
        "terms": pa.list_(pa.struct({"feature": _TEXT, "weight": _DOUBLE})),
        "nodes": pa.list_(_NODE_TYPE),
    },
}

DEFAULT_HOME_FEATURES = {
    "area": 800.0,
    "bedroom_num": 2,
    "bathroom_num": 2,
    "balcony_num": 1,
    "total_floors": 10,
    "age": 5,
    "property_type": "Apartment",
    "furnished": "Furnished",
    "locality": "Hilltop",
    "latitude": 19.1,
    "longitude": 72.9,
}


def timestamp_for_day(day_offset: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)


def create_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table]))


def create_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows))


def write_tables(folder: Path, **rows: Iterable[dict]) -> str:
    """Write each input table as Parquet and return the folder path. Omitted tables are written empty."""
    for table in SCHEMAS:
        pq.write_table(
            create_arrow_table(table, rows.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def write_text_listings(folder: Path, listings: Iterable[dict]) -> str:
    """Write a data folder in which every listing column is a string, matching the schema right after ingestion."""
    write_tables(folder)
    schema = pa.schema({**SCHEMAS["listings"], **dict.fromkeys(LISTING_COLUMNS, _TEXT)})
    pq.write_table(
        pa.Table.from_pylist(list(listings), schema), folder / "listings.parquet"
    )
    return str(folder)


def make_listing(**changes: object) -> dict:
    defaults = {
        "title": "Bright flat",
        "price": "8000000",
        "area": "800",
        "price_per_sqft": 1.0,
        "city": "Port",
    }
    return {
        **DEFAULT_HOME_FEATURES,
        **defaults,
        "_source_file": "a.csv",
        "_ingested_at": timestamp_for_day(0),
        **changes,
    }


def generate_listings(num_rows: int, seed: int = 0) -> list[dict]:
    """Generate valid listings with prices correlated with their features. A third of them share one locality."""
    rng = random.Random(seed)

    def generate_listing(index: int) -> dict:
        area = rng.randrange(400, 3000)
        latitude = round(rng.uniform(18.9, 19.4), 5)
        property_type = rng.choice(
            ["Apartment", "Apartment", "Villa", "Studio Apartment"]
        )
        unit_price = (
            20_000
            - 15_000 * (latitude - 18.9)
            + 4_000 * (property_type == "Villa")
            + rng.gauss(0, 400)
        )
        return make_listing(
            title=f"Home {seed}-{index}",
            price=str(round(area * unit_price) + 4_000_000),
            area=str(area),
            locality=(
                "Hilltop" if index % 3 == 0 else f"Ward {int(rng.random() ** 2 * 25)}"
            ),
            property_type=property_type,
            bedroom_num=area // 600,
            bathroom_num=rng.randrange(4),
            age=rng.randrange(40),
            total_floors=rng.randrange(1, 30),
            furnished=rng.choice(["Unfurnished", "Semi-Furnished", "Furnished"]),
            latitude=latitude,
            longitude=round(rng.uniform(72.8, 73.1), 5),
            _source_file=f"feed/{index % 7}.csv",
            _ingested_at=timestamp_for_day(rng.uniform(180, 365)),
        )

    return [generate_listing(index) for index in range(num_rows)]


def make_request(request_id: int, **changes: object) -> dict:
    return {
        "request_id": request_id,
        "requested_at": timestamp_for_day(100),
        **DEFAULT_HOME_FEATURES,
        **changes,
    }


def make_upload(upload_id: int, file_name: str, content: str | bytes) -> dict:
    file_bytes = content.encode() if isinstance(content, str) else content
    return {
        "upload_id": upload_id,
        "file_name": file_name,
        "uploaded_at": timestamp_for_day(0),
        "file_bytes": file_bytes,
    }


def run(
    run_id: str,
    rmse: float | None,
    job: int = 1,
    model: str = PROD_MODEL_NAME,
    **changes: object,
) -> dict:
    metadata = {
        "run_id": run_id,
        "job_run_id": job,
        "model_name": model,
        "model_family": "random_forest",
    }
    return {
        **metadata,
        "started_at": timestamp_for_day(job),
        "test_rmse": rmse,
        "test_r2": rmse,
        **changes,
    }


def version(
    model_version: int,
    run_id: str,
    rmse: str | None = "100",
    model: str = PROD_MODEL_NAME,
) -> dict:
    metadata = {
        "model_name": model,
        "version": model_version,
        "run_id": run_id,
        "registered_at": timestamp_for_day(model_version),
    }
    return {**metadata, "model_family": "random_forest", "test_rmse": rmse}


def move(
    event_id: int,
    alias: str,
    model_version: int,
    day_offset: float = 0,
    model: str = PROD_MODEL_NAME,
) -> dict:
    return {
        "event_id": event_id,
        "model_name": model,
        "alias_name": alias,
        "version": model_version,
        "set_at": timestamp_for_day(day_offset),
    }


def split(node: int, feature: str, threshold: float | None, tree: int = 0) -> dict:
    return {
        "tree": tree,
        "node": node,
        "feature": feature,
        "threshold": threshold,
        "leaf": None,
    }


def make_leaf_node(node: int, value: float | None, tree: int = 0) -> dict:
    return {
        "tree": tree,
        "node": node,
        "feature": None,
        "threshold": None,
        "leaf": value,
    }


def make_saved_model(
    run_id: str,
    intercept: float | None = 1e6,
    nodes: Sequence = (),
    **weights: float | None,
) -> dict:
    terms = [
        {"feature": feature, "weight": weight} for feature, weight in weights.items()
    ]
    return {
        "run_id": run_id,
        "intercept": intercept,
        "terms": terms,
        "nodes": list(nodes),
    }


def csv_text(
    records: Iterable[Sequence], ending: str = "\n", quoting: int = csv.QUOTE_MINIMAL
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending, quoting=quoting).writerows(records)
    return buffer.getvalue()


def make_listings_csv(listings: Iterable[dict], **csv_options: object) -> str:
    return csv_text(
        [
            LISTING_COLUMNS,
            *([row[name] for name in LISTING_COLUMNS] for row in listings),
        ],
        **csv_options,
    )


def make_workbook(
    records: Sequence[Sequence], shared: bool = True, extra_rows: str = ""
) -> bytes:
    """Build an .xlsx file with the records on its first sheet, which is stored after the second. Omit None cells."""
    strings: list[str] = []

    def build_cell_xml(value: object, col_index: int, row: int) -> str:
        address = f"{'A' * (col_index // 26)}{chr(ord('A') + col_index % 26)}{row}"
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        strings.append(f'<t xml:space="preserve">{escape(value)}</t>')
        body = (
            f't="s"><v>{len(strings) - 1}</v>'
            if shared
            else f't="inlineStr"><is>{strings[-1]}</is>'
        )
        return f'<c r="{address}" {body}</c>'

    def build_relationships_xml(**targets: tuple[str, str]) -> str:
        entries = [
            f'<Relationship Id="{rel_id}" Type="urn:x/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        ]
        return f'<Relationships xmlns="urn:links">{"".join(entries)}</Relationships>'

    rows = "".join(
        f'<row r="{row}">{"".join(build_cell_xml(value, col_index, row) for col_index, value in enumerate(record))}</row>'
        for row, record in enumerate(records, 1)
    )
    parts = {
        "_rels/.rels": build_relationships_xml(
            book=("officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": '<workbook xmlns:r="urn:r"><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            a=("worksheet", "sheet1.xml"),
            b=("worksheet", "/xl/sheet2.xml"),
            c=("sharedStrings", "strings.xml"),
        ),
        "xl/sheet1.xml": '<worksheet><sheetData><row r="1"><c r="A1"><v>1</v></c></row></sheetData></worksheet>',
        "xl/sheet2.xml": f'<worksheet xmlns="urn:main"><sheetData>{rows}{extra_rows}</sheetData></worksheet>',
        "xl/strings.xml": f"<sst>{''.join(f'<si>{text}</si>' for text in strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all eight tables with nulls, duplicates, ties, boundary and out-of-range values, and malformed files."""
    return {
        "listings": _make_edge_case_listings(),
        "listing_files": _make_edge_case_listing_files(),
        "score_requests": _make_edge_case_requests(),
        "uploads": _make_edge_case_uploads(),
        **_make_edge_case_registry(),
    }


_EDGE_CASE_LOCALITIES = [
    None,
    "",
    " ",
    " Hilltop ",
    "hilltop",
    "HILLTOP\t",
    f"{NBSP}Hilltop",
]
_EDGE_CASE_LOCALITIES += ["Café", "Cafe\N{COMBINING ACUTE ACCENT}"]
_EDGE_CASE_NUMERIC_STRINGS = [None, "", " 9e6 ", "+.5e3", "700.", "-1", "0"]
_EDGE_CASE_NUMERIC_STRINGS += [
    "1,150",
    "9d",
    "0x1p9",
    "NaN",
    "1e999",
    "\t900",
    "9\n",
    "٩",
]
_EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    'say "hi", twice',
    "two\nlines",
    "two\r\nlines",
    "back\\",
    "#1",
    "NA",
    "🏠",
    "ｚ",
    '"',
]


def _make_edge_case_listings() -> list[dict]:
    variations = {
        "title": _EDGE_CASE_TEXTS,
        "price": [
            *_EDGE_CASE_NUMERIC_STRINGS,
            "500000000",
            "500000001",
            "2147483647",
            "804",
        ],
        "area": _EDGE_CASE_NUMERIC_STRINGS,
        "price_per_sqft": [None, NAN, -INF, -0.0, 0.0],
        "locality": _EDGE_CASE_LOCALITIES,
        "city": [None, "", "Anchor", " Port", "🏠", "ｚ"],
        "property_type": [None, " Villa ", "villa", "Plot", "Independent House"],
        "bedroom_num": [None, NAN, 2.5, -0.5, -1.0, 9999999999.0, 1.0],
        "bathroom_num": [None, -1, 0, 16],
        "balcony_num": [None, -1, 0],
        "furnished": [None, "Luxury", "Unfurnished", "Furnished\t"],
        "age": [None, -1, 0],
        "total_floors": [None, 0, 1],
        "latitude": [None, NAN, 5.999, 6.0, 38.0, 38.001],
        "longitude": [None, INF, 67.999, 68.0, 98.0, 98.001],
    }
    rng = random.Random(1)
    single_overrides = [
        {name: value} for name, values in variations.items() for value in values
    ]
    # Rows with the default title collide on the listing key; a unique title keeps them distinct.
    overrides = [
        *single_overrides,
        *(
            {"title": f"Odd {index}", **override}
            for index, override in enumerate(single_overrides)
        ),
    ]
    overrides += [
        {**rng.choice(single_overrides), **rng.choice(single_overrides)}
        for _ in range(150)
    ]
    # Day offset 274 is October 1.
    timestamps = [
        timestamp_for_day(0),
        timestamp_for_day(31) - timedelta(microseconds=1),
        timestamp_for_day(31),
        timestamp_for_day(274),
        timestamp_for_day(300),
    ]
    edge_cases = [
        make_listing(
            _source_file=rng.choice(["a.csv", "b.csv"]),
            _ingested_at=rng.choice(timestamps),
            **override,
        )
        for override in overrides
    ]
    same_price_listings = [
        make_listing(locality="Level", area=str(area)) for area in (700, 800, 900)
    ]
    return [
        *generate_listings(150),
        *same_price_listings,
        *edge_cases,
        *edge_cases[::5],
        *[make_listing(title="Hot deal")] * 250,
    ]


def _make_edge_case_listing_files() -> list[dict]:
    listings = _make_edge_case_listings()[:480]
    header = ",".join(LISTING_COLUMNS)
    csv_by_path = {
        "feed/plain.csv": make_listings_csv(listings[:200]),
        "feed/again/plain.csv": make_listings_csv(listings[:200]),
        "owner posts/quoted+100%25.csv": BOM
        + make_listings_csv(listings[200:], ending="\r\n", quoting=csv.QUOTE_ALL),
        "_hidden/.ragged": f'\n\r\n{header}\r\n\n \nshort,1\n{"x," * 20}\n""\n12" tiles,"",3\r\n"a\n\nb",4',
        "../../wide.csv": f"{header.upper()}\nt,3000000000,+7,Infinity,,,,9223372036854775808, 1,-2147483648\n",
        "feed": header,
        "/" + "é" * 300: f"{header},extra\n",
        "": "",
        "c:*[x]{y}._COPYING_": f"{BOM}\n\n",
    }
    return [
        {"file_path": path, "landed_at": timestamp_for_day(0), "csv_text": text}
        for path, text in csv_by_path.items()
    ]


def _make_edge_case_requests() -> list[dict]:
    variations = {
        "area": [
            None,
            NAN,
            INF,
            -INF,
            -5.0,
            0.0,
            99.9,
            100.0,
            20000.0,
            20000.5,
            0.1 + 0.2,
            1e-7,
        ],
        "bedroom_num": [None, -1, 0, 10, 11],
        "bathroom_num": [None, -1, 0, 10, 16],
        "balcony_num": [None, -1, 10, 11],
        "total_floors": [None, 0, 1, 100, 101],
        "age": [None, -1, 0, 100, 101],
        "property_type": [None, "", "villa", "Villa", " Villa", "O'Brien's ${x}"],
        "furnished": [None, "", "Luxury", "Semi-Furnished"],
        "locality": [
            *_EDGE_CASE_LOCALITIES,
            *_EDGE_CASE_TEXTS,
            "CAFÉ",
            "café ",
            "ward 1",
        ],
        "latitude": [None, NAN, 0.0, -400.0],
        "longitude": [None, INF],
    }
    rng = random.Random(2)
    single_overrides = [
        {name: value} for name, values in variations.items() for value in values
    ]
    overrides = [*single_overrides, {"bedroom_num": -1, "bathroom_num": 8}]
    overrides += [
        {**rng.choice(single_overrides), **rng.choice(single_overrides)}
        for _ in range(150)
    ]
    requests = [
        make_request(index, requested_at=timestamp_for_day(index % 100 / 2), **override)
        for index, override in enumerate(overrides)
    ]
    return [*requests, *requests[::7], *[make_request(-1)] * 100]


def _make_edge_case_uploads() -> list[dict]:
    homes = [
        DEFAULT_HOME_FEATURES,
        DEFAULT_HOME_FEATURES,
        {
            **DEFAULT_HOME_FEATURES,
            "area": "950.5",
            "bedroom_num": "2.5",
            "locality": ' a "b",\nc ',
        },
        {
            **DEFAULT_HOME_FEATURES,
            "area": None,
            "age": "two",
            "furnished": "",
            "locality": "NA",
        },
        {
            **DEFAULT_HOME_FEATURES,
            "bathroom_num": True,
            "total_floors": 1e10,
            "property_type": 7,
            "locality": "Café",
        },
        *({**DEFAULT_HOME_FEATURES, "age": age} for age in range(8)),
    ]
    records = [
        [*REQUEST_COLUMNS, "note", "area"],
        *([*home.values(), "x,y", 1] for home in homes),
    ]
    by_column = {
        name: {
            str(index): homes[index][name]
            for index in sorted(range(len(homes)), key=str)
        }
        for name in DEFAULT_HOME_FEATURES
    }
    header = ",".join(REQUEST_COLUMNS)
    files = {
        "plain.csv": csv_text(records),
        "a/b.final.CSV": BOM
        + csv_text([record[::-1] for record in records], "\r\n", csv.QUOTE_ALL),
        "ragged.csv": f"\n{header}\n900,1\n\n{'1,' * 20}\n,\n",
        "header.csv": header,
        "lacking.csv": f"Area, age,{header.partition('age,')[2]}\n1,2\n",
        "cut.csv": f'{header}\n1,"never closed\n',
        "latin.csv": f"{header}\nCafé\n".encode("latin-1"),
        "blank.csv": f"{BOM}\r\n\n",
        "empty.csv": "",
        "records.json": json.dumps(
            [*homes, {}, {"extra": {"deep": [1]}, "age": [1], "locality": {}}], indent=1
        ),
        "columns.JSON": json.dumps(
            {**by_column, "extra": {"0020": 1}}, ensure_ascii=False
        ),
        "no rows.json": json.dumps(dict.fromkeys(DEFAULT_HOME_FEATURES, {})),
        "list.json": " [] ",
        "object.json": "{}",
        "scalars.json": "[1, 2]",
        "gap.json": json.dumps([DEFAULT_HOME_FEATURES, None]),
        "single.json": json.dumps(DEFAULT_HOME_FEATURES),
        "lists.json": json.dumps(
            {name: [value] for name, value in DEFAULT_HOME_FEATURES.items()}
        ),
        "labels.json": json.dumps(
            {name: {"first": value} for name, value in DEFAULT_HOME_FEATURES.items()}
        ),
        "null column.json": json.dumps({**by_column, "extra": None}),
        "scalar column.json": json.dumps({**by_column, "extra": 1}),
        "twice.json": json.dumps([DEFAULT_HOME_FEATURES]) * 2,
        "cut.json": json.dumps(homes)[:-1],
        "null.json": "null",
        "shared.xlsx": make_workbook([*records[:3], [], [None, ""], *records[3:]]),
        "inline.XLSX": make_workbook(
            [[*[None] * 20, *record] for record in records], shared=False
        ),
        "blank.xlsx": make_workbook([]),
        "cut.xlsx": make_workbook(records)[:-30],
        "text.xlsx": csv_text(records),
        "empty.xlsx": "",
        "old.xls": "?",
        "plain.csv.bak": csv_text(records),
        "csv": "",
        ".csv": csv_text(records),
    }
    return [
        make_upload(index - 2, name, content)
        for index, (name, content) in enumerate(files.items())
    ]


def _make_edge_case_registry() -> dict[str, list[dict]]:
    first_tree = [
        split(1, "area", 800.0),
        make_leaf_node(2, 5e6),
        split(3, "property_type=Villa", 0.5),
        make_leaf_node(6, 2e7),
        make_leaf_node(7, 3e7),
    ]
    second_tree = [
        split(1, "locality_listing_count", 5.5, 1),
        make_leaf_node(2, -1e5, 1),
        make_leaf_node(3, 4e6, 1),
    ]
    models = [
        make_saved_model(
            "line",
            area=12_000.5,
            bed_bath_ratio=7.0,
            **{"property_type=O'Brien's ${x}": 3.0},
        ),
        make_saved_model(
            "trees",
            nodes=[*second_tree, *first_tree],
            distance_from_center_km=-1.25,
            furnished_encoded=9.0,
        ),
        make_saved_model("flat"),
        make_saved_model("zero", 0.0),
        make_saved_model("nan", nodes=[*first_tree[:-1], make_leaf_node(7, NAN)]),
        make_saved_model("gap", nodes=first_tree[:-1]),
        make_saved_model("twice", nodes=[*first_tree, first_tree[-1]]),
        make_saved_model("leaks", price_per_sqft=1.0),
        {"run_id": "nulls"},
    ]
    versions = [
        version(1, "line"),
        version(2, "gap"),
        version(3, "trees", "1.5e2"),
        version(4, "line", " 153 "),
    ]
    champion_history = [
        (1, 1, 5),
        (2, 2, 10),
        (3, 9, 15),
        (4, 4, 20),
        (6, 3, 30),
        (5, 1, 30),
        (6, 3, 30),
    ]
    events = [
        move(event_id, "champion", model_version, day_offset)
        for event_id, model_version, day_offset in champion_history
    ]
    events += [
        move(7, "challenger", 4, 40_000),
        move(8, "Champion", 1, 50),
        move(9, "challenger", 1, model="dangling"),
    ]
    promotion_cases = [(model["run_id"], "90", "100") for model in models]
    promotion_cases += [
        ("absent", "1", "1"),
        ("flat", "102", "100"),
        ("flat", "102.01", "100"),
        ("flat", "nan", "100"),
    ]
    promotion_cases += [("flat", "500", None)]
    for index, (run_id, challenger_rmse, champion_rmse) in enumerate(promotion_cases):
        model = f"contest {index}"
        versions += [
            version(1, "flat", champion_rmse, model),
            version(5, run_id, challenger_rmse, model),
        ]
        events += [
            move(100 + index, "champion", 1, model=model),
            move(200 + index, "challenger", 5, model=model),
        ]

    rng = random.Random(3)
    rmse_values = [None, NAN, INF, -INF, *(100.0 + step for step in range(12))]
    runs = [
        run(
            f"{rng.choice('aZé')}{index}",
            rng.choice(rmse_values),
            job=0 if index % 3 == 0 else rng.randrange(40),
            model=rng.choice([PROD_MODEL_NAME, PROD_MODEL_NAME, "contest 0", "new"]),
            model_family=rng.choice(
                [None, "unknown", "random_forest", "deep_boosting"]
            ),
        )
        for index in range(300)
    ]
    runs += [
        run("crashed", None, model="contest 1"),
        run("diverged", NAN, model="hopeless"),
    ]
    return {
        "saved_models": models,
        "model_versions": versions,
        "alias_events": events,
        "training_runs": runs,
    }
