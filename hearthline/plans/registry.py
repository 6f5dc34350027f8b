"""Read a namespace's model registry and load its registered models."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthline import tables
from hearthline.errors import ModelLoadError
from hearthline.models.formula import FormulaModel
from hearthline.models.interface import MissingModel, PriceModel
from hearthline.models.store import load_model
from hearthline.operators.registry import CHAMPION, get_current_aliases
from hearthline.sources.namespace import Namespace
from hearthline.sources.scratch import create_local_dataframe

log = logging.getLogger(__name__)

_VERSIONS_SCHEMA = "model_name string, version bigint, run_id string, registered_at timestamp, model_family string, test_rmse string"
_EVENTS_SCHEMA = "event_id bigint, model_name string, alias_name string, version bigint, set_at timestamp"


@dataclass(frozen=True)
class ModelVersion:
    """The target of an alias. If the alias doesn't exist, `version` is None and the model predicts null."""

    version: int | None
    model: PriceModel


@dataclass(frozen=True)
class Registry:
    """Model registry backed by append-only tables of runs, numbered versions and alias events.

    Each run's model is stored as either a folder or a table row.
    """

    namespace: Namespace

    def runs(self) -> DataFrame:
        return self.namespace.read(tables.TRAINING_RUNS)

    def versions(self) -> DataFrame:
        return self._read_or_empty(tables.MODEL_VERSIONS, _VERSIONS_SCHEMA)

    def events(self) -> DataFrame:
        return self._read_or_empty(tables.ALIAS_EVENTS, _EVENTS_SCHEMA)

    def aliases(self, model_name: str | None = None) -> DataFrame:
        """Return the current alias targets for one model, or for all models if `model_name` is None."""
        events = self.events()
        model_events = (
            events
            if model_name is None
            else events.filter(col("model_name") == model_name)
        )
        return get_current_aliases(model_events, self.versions())

    def model_folder(self, run_id: str) -> str:
        return self.namespace.path("models", f"run-{quote(run_id, safe='')}")

    def load(
        self, model_name: str | None = None, alias: str = CHAMPION
    ) -> ModelVersion:
        """Load the model version that an alias points to. `model_name` defaults to the namespace's model."""
        return self.load_aliases(model_name or self.namespace.model_name, alias)[0]

    def load_aliases(self, model_name: str, *aliases: str) -> list[ModelVersion]:
        """Load the model versions for the given aliases of one model from a single registry snapshot."""
        rows = (
            self.aliases(model_name).filter(col("alias_name").isin(*aliases)).collect()
        )
        models = self.load_runs(row.run_id for row in rows)
        resolved = {
            row.alias_name: ModelVersion(row.version, models[row.run_id])
            for row in rows
        }
        return [
            resolved.get(alias)
            or ModelVersion(None, _make_missing_model(model_name, f"it has no {alias}"))
            for alias in aliases
        ]

    def load_runs(self, run_ids: Iterable[str | None]) -> dict[str | None, PriceModel]:
        """Load each run's model, or a MissingModel with the failure reason. A None run ID denotes a dangling alias."""
        run_ids = list(dict.fromkeys(run_ids))
        parameters_by_run = {}
        if run_ids and self.namespace.exists(tables.SAVED_MODELS):
            rows = (
                self.namespace.read(tables.SAVED_MODELS)
                .filter(col("run_id").isin(run_ids))
                .collect()
            )
            parameters_by_run = {row.run_id: row.asDict(recursive=True) for row in rows}

        def load_run(run_id: str | None) -> PriceModel:
            if run_id is None:
                return _make_missing_model(
                    "an alias", "it points to a version that isn't registered"
                )
            try:
                if run_id in parameters_by_run:
                    return FormulaModel.from_parameters(parameters_by_run[run_id])
                return load_model(self.namespace.spark, self.model_folder(run_id))
            except ModelLoadError as error:
                return _make_missing_model(f"run {run_id}", str(error))

        return {run_id: load_run(run_id) for run_id in run_ids}

    def _read_or_empty(self, table: str, schema: str) -> DataFrame:
        if self.namespace.exists(table):
            return self.namespace.read(table)
        return create_local_dataframe(self.namespace.spark, [], schema)


def _make_missing_model(subject: str, reason: str) -> MissingModel:
    model = MissingModel(f"cannot load {subject}: {reason}")
    log.warning(model.reason)
    return model
