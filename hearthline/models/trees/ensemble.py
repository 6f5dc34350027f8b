"""A fitted random forest or gradient-boosted model and its feature encoder."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    exp,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    when,
)

from hearthline.functions.rules import all_not_null
from hearthline.models.encoding import INDICATOR_PREFIX, Encoder
from hearthline.models.trees.binning import BinnedRows
from hearthline.models.trees.nodes import LEAF
from hearthline.models.trees.routing import Router, Tree
from hearthline.schema import MODEL_INPUTS, NUMERIC_FEATURES
from hearthline.workers import enable_pickle_by_value


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Predicts `label` ('price' or 'log_price') as the intercept plus one leaf value per tree.

    `importances` holds each input's fraction of the split gain, averaged over the trees; all 0 if no tree splits.
    Forest predictions are clipped to `label_range` to guard against rounding errors.
    """

    encoder: Encoder
    label: str
    intercept: float
    trees: Sequence[Tree]
    importances: Mapping[str, float]
    label_range: Sequence[float] | None = None

    @classmethod
    def from_grown(
        cls, binned_trees: Sequence[np.ndarray], weight: float, rows: BinnedRows
    ) -> "TreeEnsemble":
        """Build an ensemble from trained trees, converting split bins to thresholds and scaling leaves by `weight`."""
        thresholds = np.concatenate([[*edges, np.inf] for edges in rows.edges])
        bin_offsets = rows.widths.cumsum() - rows.widths
        trees, gains = [], np.zeros(len(rows.edges))
        for tree in binned_trees:
            values = weight * tree["value"]
            splits = tree[tree["feature"] != LEAF]
            values[tree["feature"] != LEAF] = thresholds[
                bin_offsets[splits["feature"]] + splits["cut"]
            ]
            trees.append((tree["feature"].copy(), values))
            np.add.at(gains, splits["feature"], splits["gain"] / splits["gain"].sum())

        importances = dict.fromkeys(MODEL_INPUTS, 0.0)
        for name, importance in zip(
            rows.encoder.names, gains / (gains.sum() or 1.0), strict=True
        ):
            importances[
                "property_type" if name.startswith(INDICATOR_PREFIX) else name
            ] += float(importance)
        return cls(rows.encoder, rows.label, rows.mean, trees, importances)

    def price(self) -> Column:
        router = Router(self.trees)
        num_features = len(self.encoder.names)

        def sum_leaf_values(features: pa.Array) -> pa.Array:
            chunks = router.pieces(_matrix(features, num_features))
            return pa.array(
                np.concatenate([sum(router.leaf_values(chunk)) for chunk in chunks])
            )

        enable_pickle_by_value()
        prediction = self.intercept + arrow_udf(sum_leaf_values, "double")(
            array(*self.encoder.columns())
        )
        if self.label_range:
            label_min, label_max = map(lit, self.label_range)
            prediction = least(greatest(prediction, label_min), label_max)
        return when(
            all_not_null(NUMERIC_FEATURES),
            exp(prediction) if self.label == "log_price" else prediction,
        )

    def errors_by_tree_count(self, listings: DataFrame) -> DataFrame:
        """Return the label `rmse` using only the first `tree_count` trees, for each count starting at 1."""
        router = Router(self.trees)
        num_features = len(self.encoder.names)
        intercept = self.intercept

        def sum_squared_errors(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                base_errors = intercept - batch[0].to_numpy()
                matrix = _matrix(batch[1], num_features)
                for errors, chunk in zip(
                    router.pieces(base_errors), router.pieces(matrix), strict=True
                ):
                    sse = [
                        np.square(errors + leaf_sum).sum()
                        for leaf_sum in accumulate(router.leaf_values(chunk))
                    ]
                    yield pa.record_batch({"rows": [len(chunk)], "squares": [sse]})

        enable_pickle_by_value()
        return (
            listings.select(
                self.label, array(*self.encoder.columns()).alias("features")
            )
            .mapInArrow(sum_squared_errors, "rows bigint, squares array<double>")
            .select("rows", posexplode("squares").alias("at", "square"))
            .groupBy((col("at") + 1).alias("tree_count"))
            .agg(sqrt(F.sum("square") / F.sum("rows")).alias("rmse"))
        )


def _matrix(features: pa.Array, num_features: int) -> np.ndarray:
    """Return a (rows, features) matrix with NaN for null. Spark transfers one array faster than separate columns."""
    return features.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_features)
