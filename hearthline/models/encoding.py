"""Encode model inputs as numeric features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, when

from hearthline.functions.rules import all_not_null, is_satisfied
from hearthline.schema import NUMERIC_FEATURES

INDICATOR_PREFIX = "property_type="


@dataclass(frozen=True)
class Encoder:
    """One-hot encodes the property types seen during fitting and appends the unscaled numeric features."""

    property_types: Sequence[str]

    @classmethod
    def fit(cls, listings: DataFrame) -> "Encoder":
        """Collect the property types of validated listings. Validation limits them to the few the market allows."""
        return cls(
            sorted(
                row[0] for row in listings.select("property_type").distinct().collect()
            )
        )

    @property
    def names(self) -> list[str]:
        """Feature names, in the same order as the elements of `features`."""
        return [
            *(INDICATOR_PREFIX + name for name in self.property_types),
            *NUMERIC_FEATURES,
        ]

    def knows_type(self) -> Column:
        return is_satisfied(col("property_type").isin(list(self.property_types)))

    def columns(self) -> list[Column]:
        """Return one double column per feature. A null or unseen property type sets all indicators to 0."""
        indicators = [
            col("property_type").eqNullSafe(name) for name in self.property_types
        ]
        return [
            column.cast("double")
            for column in (*indicators, *map(col, NUMERIC_FEATURES))
        ]

    def features(self) -> Column:
        """Return `columns` as an array column, or null if any numeric feature is null."""
        return when(all_not_null(NUMERIC_FEATURES), array(*self.columns()))
