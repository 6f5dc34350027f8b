"""Full refresh of the layers and market summaries. Each task can run independently on the stored tables."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from hearthline import tables
from hearthline.concurrency import run_concurrently
from hearthline.operators import quality, summaries
from hearthline.operators.cleaning import add_ingest_timestamp, to_bronze, to_silver
from hearthline.operators.features import to_gold
from hearthline.operators.keys import resolve_id_collisions
from hearthline.operators.localities import LocalityLookup, summarize_localities
from hearthline.plans.attempts import Attempt
from hearthline.schema import LISTING_KEY
from hearthline.sources import listing_files
from hearthline.sources.landing import LandingFolder
from hearthline.sources.namespace import Namespace
from hearthline.sources.scratch import create_local_dataframe

LAYERS = (tables.RAW, tables.BRONZE, tables.SILVER, tables.GOLD)
SUMMARIES = {
    tables.BY_LOCALITY: summaries.top_localities,
    tables.BY_PROPERTY_TYPE: summaries.by_property_type,
    tables.CORRELATIONS: summaries.correlations_with_price,
}
ALL_TABLES = (*LAYERS, *SUMMARIES)

_CONTROL_COLUMNS = {
    tables.SILVER: "price",
    tables.GOLD: "price",
    tables.BY_LOCALITY: "listing_count",
    tables.BY_PROPERTY_TYPE: "listing_count",
    tables.CORRELATIONS: "correlation_with_price",
}

GOLD_DESCRIPTION = "One row per valid listing: its price and the features that price models learn from."


def ingest(
    namespace: Namespace,
    source: LandingFolder,
    types: Mapping[str, str] | None = None,
    infer_types: bool = False,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Overwrite the raw table with the records from the source's CSV files.

    Columns remain strings to avoid data loss, unless they are listed in `types` or `infer_types` is set. Type
    inference takes an extra pass.
    """
    rows = listing_files.listing_rows(listing_files.read_records(source))
    inferred_types = listing_files.infer_types(rows) if infer_types else {}
    typed_listings = listing_files.cast_columns(
        rows, {**inferred_types, **(types or {})}
    )
    return namespace.overwrite(
        tables.RAW, add_ingest_timestamp(typed_listings, ingested_at)
    )


def refresh_bronze(namespace: Namespace, strict: bool = False) -> DataFrame:
    """Rebuild bronze from raw. With `strict`, a value that can't be cast fails the task and leaves bronze unchanged."""
    return namespace.overwrite(
        tables.BRONZE, to_bronze(namespace.read(tables.RAW), strict)
    )


def refresh_silver(namespace: Namespace) -> DataFrame:
    """Rebuild silver from bronze."""
    return publish_silver(namespace, namespace.read(tables.BRONZE))


def publish_silver(namespace: Namespace, typed_listings: DataFrame) -> DataFrame:
    """Clean the typed listings and overwrite silver with them, ensuring that house_id is unique."""
    staged = namespace.stage(tables.SILVER, to_silver(typed_listings))
    staged_rows = staged.read(namespace.spark)
    if (
        resolved := resolve_id_collisions(staged_rows, "house_id", LISTING_KEY)
    ) is not staged_rows:
        staged = namespace.stage(tables.SILVER, resolved)
    return namespace.publish(tables.SILVER, staged)


def refresh_quarantine(namespace: Namespace) -> DataFrame:
    """Rebuild the quarantine table from the bronze rows that fail validation."""
    return namespace.overwrite(
        tables.QUARANTINE, quality.get_rejected_rows(namespace.read(tables.BRONZE))
    )


def refresh_gold(namespace: Namespace) -> DataFrame:
    """Rebuild the feature table from silver. An invalid house_id raises KeyViolation and leaves the table unchanged."""
    gold = to_gold(namespace.read(tables.SILVER), publish_lookup(namespace))
    return namespace.overwrite(
        tables.GOLD, gold, primary_key=["house_id"], description=GOLD_DESCRIPTION
    )


def publish_lookup(namespace: Namespace) -> LocalityLookup:
    """Publish the locality lookup for the current silver table, so training and scoring can avoid scanning silver."""
    silver = namespace.snapshot(tables.SILVER)
    summary = summarize_localities(silver.read(namespace.spark))
    stored = namespace.tagged(silver_version=silver.version).overwrite(
        tables.LOCALITY_LOOKUP, summary
    )
    return LocalityLookup.from_summary(stored)


def get_gold_lookup(namespace: Namespace) -> LocalityLookup:
    """Return the locality lookup used for gold's listing counts."""
    return LocalityLookup.from_summary(namespace.read(tables.LOCALITY_LOOKUP))


def get_current_lookup(namespace: Namespace) -> LocalityLookup:
    """Return the stored locality lookup, or recompute it if silver has changed since it was written."""
    silver = namespace.snapshot(tables.SILVER)
    if namespace.tag(tables.LOCALITY_LOOKUP, "silver_version") == silver.version:
        return get_gold_lookup(namespace)
    return LocalityLookup.from_silver(silver.read(namespace.spark))


def refresh_summary(
    namespace: Namespace, table: str, silver: DataFrame | None = None
) -> DataFrame:
    """Rebuild one of SUMMARIES from `silver`, which defaults to the stored silver table."""
    summary = SUMMARIES[table](
        namespace.read(tables.SILVER) if silver is None else silver
    )
    # A summary has a few dozen rows at most, and writing a single file preserves their order.
    return namespace.overwrite(table, summary.coalesce(1))


def refresh_summaries(namespace: Namespace) -> None:
    """Rebuild the three market summaries from silver."""
    run_concurrently(
        namespace.spark, lambda table: refresh_summary(namespace, table), SUMMARIES
    )


def refresh_tables(
    namespace: Namespace,
    source: LandingFolder | None,
    only: Sequence[str] = ALL_TABLES,
    job_id: str | None = None,
    strict: bool = False,
    infer_types: bool = False,
) -> Attempt:
    """Rebuild the selected tables in dependency order. A task does not start if its upstream task has failed.

    Each table is published atomically with the job and attempt that wrote it, so rerunning with the same `job_id`
    resumes at the first unfinished table.
    """
    attempt = Attempt.begin(namespace, job_id)
    tasks: dict[str, Callable[[Namespace], DataFrame]] = {
        tables.RAW: partial(ingest, source=source, infer_types=infer_types),
        tables.BRONZE: partial(refresh_bronze, strict=strict),
        tables.SILVER: refresh_silver,
        tables.GOLD: refresh_gold,
        **{table: partial(refresh_summary, table=table) for table in SUMMARIES},
    }

    def rebuild_table(table: str) -> None:
        if table in only and namespace.tag(table, "job_id") != attempt.job_id:
            tasks[table](
                namespace.tagged(job_id=attempt.job_id, attempt=attempt.number)
            )
        elif table in only and namespace.database:
            namespace.expose(table)

    for layer in (tables.RAW, tables.BRONZE, tables.SILVER):
        rebuild_table(layer)
    run_concurrently(namespace.spark, rebuild_table, [tables.GOLD, *SUMMARIES])
    return attempt


def get_refresh_status(namespace: Namespace) -> DataFrame:
    """Return the table_name and row_count of each published layer and summary, and the attempt that wrote it."""

    def get_table_status(table: str) -> DataFrame:
        return namespace.read(table).select(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            lit(namespace.tag(table, "attempt")).cast("int").alias("attempt"),
        )

    empty_df = create_local_dataframe(
        namespace.spark, [], "table_name string, row_count bigint, attempt int"
    )
    return reduce(
        DataFrame.unionByName,
        map(get_table_status, filter(namespace.exists, ALL_TABLES)),
        empty_df,
    )


def describe_tables(namespace: Namespace) -> DataFrame:
    """Return table_name, row_count, sorted column_names and a control total for each layer and summary as published."""

    def describe_table(table: str) -> DataFrame:
        df = namespace.read(table)
        return df.select(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            lit(sorted(df.columns)).alias("column_names"),
            F.sum(_CONTROL_COLUMNS.get(table, lit(None))).cast("double").alias("total"),
        )

    return reduce(DataFrame.unionByName, map(describe_table, ALL_TABLES))
