"""The price model interface used for scoring."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


class PriceModel(Protocol):
    def price(self) -> Column:
        """Return the price predicted from the model input columns, or null if any numeric input is null."""


@dataclass(frozen=True)
class MissingModel:
    """Placeholder for a model that can't be loaded, so a batch still returns all its rows with null prices."""

    reason: str

    def price(self) -> Column:
        return lit(None).cast("double")


@dataclass(frozen=True)
class ModelSwitch:
    """Scores each row with the first model whose condition matches. Unmatched rows get a null price."""

    cases: Sequence[tuple[Column, PriceModel]]

    def price(self) -> Column:
        price = when(lit(False), lit(None).cast("double"))
        for condition, model in self.cases:
            price = price.when(condition, model.price())
        return price
