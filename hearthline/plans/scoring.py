"""Score single homes, request tables and uploaded files with registered price models."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, max_by, unix_micros, when

from hearthline import tables
from hearthline.market import FORM_DEFAULTS
from hearthline.models.interface import ModelSwitch, PriceModel
from hearthline.models.store import load_lookup, load_model
from hearthline.operators.localities import LocalityLookup
from hearthline.operators.registry import CHAMPION
from hearthline.operators.requests import price, price_forms, request_column
from hearthline.plans.refresh import get_current_lookup
from hearthline.plans.registry import Registry
from hearthline.schema import REQUEST_COLUMNS
from hearthline.sources.exports import export_csv_per_upload
from hearthline.sources.namespace import Namespace
from hearthline.sources.scratch import create_local_dataframe, materialize_columnar
from hearthline.sources.uploads import (
    FILE_FORMATS,
    get_accepted_headers,
    build_intake_report,
    parse_uploads,
    extract_request_rows,
)

HOME_PRICE_SCHEMA = """
    locality string, accepted boolean, latitude double, longitude double,
    predicted_price double, predicted_price_per_sqft double
"""


def score_requests(
    namespace: Namespace,
    requests: DataFrame,
    lookup: LocalityLookup,
    model_name: str | None = None,
    alias: str = CHAMPION,
) -> DataFrame:
    """Add predicted_price to every request. It is null if the request is incomplete or the model can't be loaded."""
    return price(requests, lookup, Registry(namespace).load(model_name, alias).model)


def price_home(
    namespace: Namespace,
    model_name: str | None = None,
    alias: str = CHAMPION,
    **values: str | float | None,
) -> Row:
    """Predict the price of one home as a form submission. Omitted request values use the form's defaults.

    Returns a row of HOME_PRICE_SCHEMA. A home outside the form's allowed ranges or choices is rejected, with no price.
    """
    if unknown_fields := sorted(set(values) - set(REQUEST_COLUMNS)):
        raise TypeError(f"a home has no {', '.join(unknown_fields)}")
    lookup = get_current_lookup(namespace)
    home = FORM_DEFAULTS | {
        name: value for name, value in values.items() if value is not None
    }
    if "locality" not in home:
        home["locality"] = lookup.summary.agg(F.min("locality")).first()[0]
    raw_row = [
        None if home.get(name) is None else str(home[name]) for name in REQUEST_COLUMNS
    ]
    request = create_local_dataframe(
        namespace.spark,
        [raw_row],
        ", ".join(f"{name} string" for name in REQUEST_COLUMNS),
    )
    scored = price_forms(
        request, lookup, Registry(namespace).load(model_name, alias).model
    )
    return Row(locality=home["locality"], **scored.first().asDict())


def score_from_folder(requests: DataFrame, model_folder: str) -> DataFrame:
    """Score requests using only a saved model's files, including its training-time locality counts."""
    spark = requests.sparkSession
    return price(
        requests, load_lookup(spark, model_folder), load_model(spark, model_folder)
    )


def score_as_of(
    namespace: Namespace,
    requests: DataFrame,
    lookup: LocalityLookup,
    model_name: str | None = None,
) -> DataFrame:
    """Score each request with the champion as of its requested_at, adding version and predicted_price.

    The champion history has one entry per promotion, and its models must be loaded anyway. It is therefore compiled
    into a binary search expression in the projection, which avoids a range join on the requests.
    """
    registry = Registry(namespace)
    model_name = model_name or namespace.model_name
    history = (
        registry.events()
        .filter((col("model_name") == model_name) & (col("alias_name") == CHAMPION))
        .groupBy("model_name", unix_micros("set_at").alias("since"))
        .agg(max_by("version", "event_id").alias("version"))
        .join(registry.versions(), ["model_name", "version"], "left")
        .select("since", "version", "run_id")
    )
    promotions = sorted(history.collect())
    versions_by_run = defaultdict(list)
    for promotion in promotions:
        versions_by_run[promotion.run_id].append(promotion.version)
    models = registry.load_runs(versions_by_run)
    switch = ModelSwitch(
        [
            (request_column("version").isin(versions_by_run[run]), models[run])
            for run in models
        ]
    )
    version = _version_at(unix_micros("requested_at"), promotions, before=None)
    return price(requests.withColumn("version", version), lookup, switch)


def _version_at(
    timestamp: Column, promotions: Sequence[Row], before: int | None
) -> Column:
    """Return the version of the latest promotion at or before `timestamp`, or `before` if there is none."""
    if not promotions:
        return lit(before).cast("bigint")
    middle = len(promotions) // 2
    earlier = _version_at(timestamp, promotions[:middle], before)
    later = _version_at(timestamp, promotions[middle + 1 :], promotions[middle].version)
    return when(timestamp < promotions[middle].since, earlier).otherwise(later)


def score_upload_rows(
    parsed: DataFrame, lookup: LocalityLookup, model: PriceModel
) -> DataFrame:
    """Add predicted_price to the typed rows of accepted uploads, rebalancing to avoid skew from uneven file sizes."""
    return price(extract_request_rows(parsed).hint("rebalance"), lookup, model)


def score_uploads(
    namespace: Namespace,
    uploads: DataFrame,
    lookup: LocalityLookup,
    model_name: str | None = None,
    alias: str = CHAMPION,
    formats: Sequence[str] = FILE_FORMATS,
) -> DataFrame:
    """Score and return every row of the accepted uploads.

    Also publishes an intake report with each upload's validation result, and one CSV file per accepted upload with
    all its original columns followed by predicted_price.
    """
    parsed = materialize_columnar(parse_uploads(uploads, formats))
    namespace.overwrite(
        tables.UPLOAD_INTAKE, build_intake_report(parsed).hint("rebalance")
    )
    scored = materialize_columnar(
        score_upload_rows(
            parsed, lookup, Registry(namespace).load(model_name, alias).model
        )
    )

    header = concat("header", lit(["predicted_price"]))
    values = concat("as_written", array(col("predicted_price").cast("string")))
    headers = get_accepted_headers(parsed).select(
        "upload_id", lit(0).alias("row_no"), header.alias("values")
    )
    records = headers.unionByName(
        scored.select("upload_id", "row_no", values.alias("values"))
    )
    export_csv_per_upload(namespace, tables.UPLOAD_PREDICTIONS_CSV, records)
    return scored.drop("as_written")
