"""Command-line interface for the jobs. See `hearthline <command> --help`."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthline import tables
from hearthline.errors import HearthlineError
from hearthline.models.candidates import CANDIDATES
from hearthline.operators.registry import CHAMPION, RMSE_TOLERANCE, rank_runs
from hearthline.operators.requests import deduplicate_requests, price_forms
from hearthline.plans import incremental, promotion, refresh, scoring
from hearthline.plans.price_job import GATE, REGISTER, TRAIN, run_price_job
from hearthline.plans.registry import Registry
from hearthline.plans.training import DEFAULT_EXPERIMENT, train
from hearthline.queries import (
    layers,
    market,
    monitoring,
    quality,
    registry,
    serving,
    streams,
    training,
    uploads,
)
from hearthline.schema import REQUEST_COLUMNS
from hearthline.session import build_session
from hearthline.sources.exports import export_csv, get_export_folder
from hearthline.sources.landing import LandingFolder
from hearthline.sources.listing_files import audit_records
from hearthline.sources.namespace import Namespace
from hearthline.sources.scratch import create_local_dataframe
from hearthline.sources.uploads import FILE_FORMATS, read_uploads
from hearthline.streaming import listings as listing_streams
from hearthline.streaming import requests as request_streams
from hearthline.streaming.sources import read_parquet_stream

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        layers,
        quality,
        market,
        uploads,
        serving,
        registry,
        monitoring,
        training,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
LISTING_STREAMS = {
    tables.BRONZE: listing_streams.bronze_stream,
    tables.SILVER: listing_streams.silver_stream,
    tables.LIVE_LOCALITY_SUMMARY: listing_streams.locality_summary_stream,
}
REQUEST_STREAMS = {
    tables.LIVE_PREDICTIONS: request_streams.scoring_stream,
    tables.UPLOAD_RECEIPTS: request_streams.upload_scoring_stream,
    tables.REQUEST_MONITOR: request_streams.request_monitor_stream,
}

OPTIONS = {
    "--namespace": {"required": True, "help": "root folder of the tables and models"},
    "--source": {"help": "folder or file to read"},
    "--only": {
        "nargs": "+",
        "choices": refresh.ALL_TABLES,
        "default": refresh.ALL_TABLES,
        "help": "tables to rebuild",
    },
    "--job-id": {"help": "repeat it to resume a job that stopped"},
    "--strict": {"action": "store_true", "help": "fail on a value that can't be cast"},
    "--infer-types": {
        "action": "store_true",
        "help": "infer the raw table's types instead of keeping text",
    },
    "--families": {
        "nargs": "+",
        "choices": CANDIDATES,
        "default": list(CANDIDATES),
        "help": "candidates to train",
    },
    "--experiment": {
        "default": DEFAULT_EXPERIMENT,
        "help": "runs of one experiment compete with each other",
    },
    "--model-name": {
        "help": "name in the registry; by default the namespace's name and '.price_model'"
    },
    "--alias": {"default": CHAMPION, "help": "alias of the version to price with"},
    "--tolerance": {
        "type": float,
        "default": RMSE_TOLERANCE,
        "help": "how much worse a challenger's RMSE may be",
    },
    "--probe-only": {
        "action": "store_true",
        "help": "check predictions on 20 rows instead of all of gold",
    },
    "--formats": {
        "nargs": "+",
        "choices": FILE_FORMATS,
        "default": FILE_FORMATS,
        "help": "file endings to accept",
    },
    "--csv": {
        "action": "store_true",
        "help": "export CSV files instead of writing a table",
    },
    "--every": {
        "help": "keep running with this interval, such as '1 minute', instead of ending when caught up"
    },
    "--database": {
        "help": "existing schema or catalog.schema in which all tables are kept current by name"
    },
    "--until": {
        "choices": (TRAIN, REGISTER, GATE),
        "default": GATE,
        "help": "last task to run",
    },
    **{
        f"--{name}": {"help": "one of the home's values; by default the form's"}
        for name in REQUEST_COLUMNS
    },
    "--output": {"help": "new Parquet folder for the result"},
    "table": {"help": "table of the namespace"},
    "kept_table": {
        "choices": [tables.RAW, *LISTING_STREAMS, *REQUEST_STREAMS],
        "help": "table to keep current",
    },
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": f"one of {', '.join(QUERIES)}",
    },
}


class Commands:
    """CLI command handlers, one method per command. Each returns a DataFrame to display."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options

    @property
    def namespace(self) -> Namespace:
        return Namespace(
            self.spark, self.options.namespace, database=self.options.database
        )

    @property
    def source(self) -> LandingFolder:
        if not self.options.source:
            raise HearthlineError("this command needs --source")
        return LandingFolder(self.spark, self.options.source)

    def run(self) -> DataFrame:
        """The whole job, from CSV files (or the stored raw table) to a gated champion."""
        args = self.options
        source = self.source if args.source else None
        settings = args.experiment, args.tolerance, args.model_name, args.job_id
        job = run_price_job(self.namespace, source, *settings, until=args.until)
        return job.by_family() if args.until == GATE else job.runs

    def refresh(self) -> DataFrame:
        """Rebuild the layers and the market summaries."""
        args = self.options
        source = self.source if tables.RAW in args.only else None
        refresh.refresh_tables(
            self.namespace,
            source,
            args.only,
            args.job_id,
            args.strict,
            args.infer_types,
        )
        return refresh.get_refresh_status(self.namespace)

    def audit(self) -> DataFrame:
        """List the landed CSV files that have a wrong header, or records that ingest would pad or cut."""
        return audit_records(self.source).filter(
            "NOT header_ok OR short_records > 0 OR long_records > 0"
        )

    def quarantine(self) -> DataFrame:
        """Rebuild the table of listings that validation drops."""
        rejected = refresh.refresh_quarantine(self.namespace)
        return rejected.groupBy("violations").count().orderBy("count", ascending=False)

    def merge(self) -> DataFrame:
        """Merge a Parquet table of new raw listings into silver and gold."""
        incremental.merge_into_silver(
            self.namespace, self.spark.read.parquet(self.source.path)
        )
        return (
            incremental.merge_into_gold(self.namespace).groupBy("change_type").count()
        )

    def train(self) -> DataFrame:
        """Train candidates on gold and record their runs."""
        candidates = {family: CANDIDATES[family] for family in self.options.families}
        job = train(
            self.namespace, candidates, self.options.model_name, self.options.experiment
        )
        return rank_runs(job.runs).orderBy("place")

    def register(self) -> DataFrame:
        """Register the experiment's best run as the challenger."""
        args = self.options
        return promotion.register_best(
            self.namespace, args.model_name, args.experiment, args.job_id
        )

    def promote(self) -> DataFrame:
        """Take the challenger through the gate."""
        args = self.options
        return promotion.validate_and_promote(
            self.namespace, args.tolerance, args.model_name, args.probe_only
        )

    def score_requests(self) -> DataFrame:
        """Price a Parquet table of requests."""
        namespace, args = self.namespace, self.options
        requests = self.spark.read.parquet(self.source.path)
        requests = (
            deduplicate_requests(requests)
            if "request_id" in requests.columns
            else requests
        )
        lookup = refresh.get_current_lookup(namespace)
        predictions = scoring.score_requests(
            namespace, requests, lookup, args.model_name, args.alias
        )
        if not args.csv:
            return namespace.overwrite(tables.PREDICTIONS, predictions)
        exported = export_csv(namespace, tables.PREDICTIONS_CSV, predictions)
        print(get_export_folder(namespace, tables.PREDICTIONS_CSV))
        return exported

    def score_forms(self) -> DataFrame:
        """Price a Parquet table of requests as the single-listing form does: within its bounds, position optional."""
        namespace, args = self.namespace, self.options
        requests = deduplicate_requests(self.spark.read.parquet(self.source.path))
        model = Registry(namespace).load(args.model_name, args.alias).model
        predictions = price_forms(
            requests, refresh.get_current_lookup(namespace), model
        )
        return namespace.overwrite(tables.FORM_PREDICTIONS, predictions)

    def price_home(self) -> DataFrame:
        """Price one home from its values, as the form does."""
        args = self.options
        values = {name: getattr(args, name) for name in REQUEST_COLUMNS}
        prediction = scoring.price_home(
            self.namespace, args.model_name, args.alias, **values
        )
        return create_local_dataframe(
            self.spark, [prediction], scoring.HOME_PRICE_SCHEMA
        )

    def score_uploads(self) -> DataFrame:
        """Price a folder of CSV, JSON and workbook files, writing one CSV file for each."""
        namespace, args = self.namespace, self.options
        lookup = refresh.get_current_lookup(namespace)
        scoring.score_uploads(
            namespace,
            read_uploads(self.source),
            lookup,
            args.model_name,
            args.alias,
            args.formats,
        )
        print(get_export_folder(namespace, tables.UPLOAD_PREDICTIONS_CSV))
        return namespace.read(tables.UPLOAD_INTAKE)

    def stream(self) -> DataFrame:
        """Keep a table current from landing CSV files, from the streamed raw table, or from a Parquet folder."""
        namespace = self.namespace
        table = self.options.kept_table
        interval = self.options.every
        if table == tables.RAW:
            query = listing_streams.ingest_stream(namespace, self.source, interval)
        elif table in LISTING_STREAMS:
            raw = (
                self._parquet_stream()
                if self.options.source
                else listing_streams.read_raw_stream(namespace)
            )
            query = LISTING_STREAMS[table](namespace, raw, interval)
        else:
            lookup = refresh.get_current_lookup(namespace)
            model_kwargs = (
                {}
                if table == tables.REQUEST_MONITOR
                else {"model_name": self.options.model_name}
            )
            query = REQUEST_STREAMS[table](
                namespace,
                self._parquet_stream(),
                lookup,
                every=interval,
                **model_kwargs,
            )
        query.awaitTermination()
        return namespace.read(table)

    def compact(self) -> DataFrame:
        """Rewrite a table that many small changes have scattered."""
        return self.namespace.compact(self.options.table)

    def expose(self) -> DataFrame:
        """Make a table that was written without --database readable by name in Spark SQL."""
        if not self.options.database:
            raise HearthlineError("this command needs --database")
        self.namespace.expose(self.options.table)
        return self.namespace.read(self.options.table)

    def query(self) -> DataFrame:
        """Run a ready-made job or report on a folder of input tables."""
        result = QUERIES[self.options.query](self.spark, self.source.path)
        if not self.options.output:
            return result
        result.write.parquet(self.options.output)
        return self.spark.read.parquet(self.options.output)

    def _parquet_stream(self) -> DataFrame:
        schema = self.spark.read.parquet(
            self.source.path, recursiveFileLookup=True
        ).schema
        return read_parquet_stream(self.spark, self.source.path, schema)


COMMANDS = {
    Commands.run: "--namespace --source --experiment --tolerance --model-name --job-id --until",
    Commands.refresh: "--namespace --source --only --job-id --strict --infer-types",
    Commands.audit: "--source",
    Commands.quarantine: "--namespace",
    Commands.merge: "--namespace --source",
    Commands.train: "--namespace --families --experiment --model-name",
    Commands.register: "--namespace --experiment --model-name --job-id",
    Commands.promote: "--namespace --tolerance --model-name --probe-only",
    Commands.score_requests: "--namespace --source --model-name --alias --csv",
    Commands.score_forms: "--namespace --source --model-name --alias",
    Commands.price_home: "--namespace --model-name --alias "
    + " ".join(f"--{name}" for name in REQUEST_COLUMNS),
    Commands.score_uploads: "--namespace --source --model-name --alias --formats",
    Commands.stream: "kept_table --namespace --source --model-name --every",
    Commands.compact: "table --namespace",
    Commands.expose: "table --namespace",
    Commands.query: "query --source --output",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthline")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for method, option_names in COMMANDS.items():
        summary = method.__doc__
        subparser = subparsers.add_parser(
            method.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(method=method)
        for name in option_names.replace(
            "--namespace", "--namespace --database"
        ).split():
            subparser.add_argument(name, **OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if the job reports a failure, such as a challenger failing validation."""
    options = build_parser().parse_args(argv)
    try:
        options.method(
            Commands(SparkSession.getActiveSession() or build_session(), options)
        ).show(40, truncate=100)
    except HearthlineError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0
