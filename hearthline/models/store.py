"""Save and load a fitted model as a self-contained folder with its parameters, encoder and locality lookup.

All artifacts are plain JSON or Parquet, so loading is independent of library versions and executes no stored code.
"""

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from hearthline.errors import ModelLoadError
from hearthline.models.encoding import Encoder
from hearthline.models.formula import FormulaModel
from hearthline.models.trees.ensemble import TreeEnsemble
from hearthline.models.trees.routing import Tree
from hearthline.operators.localities import LocalityLookup
from hearthline.sources.folders import Location

_TREES_SCHEMA = "tree bigint, features array<tinyint>, values array<double>"
_PLAIN_FIELDS = ("label", "intercept", "importances", "label_range")


def save_model(
    model: FormulaModel | TreeEnsemble, lookup: LocalityLookup, model_dir: str
) -> None:
    """Save the model to a new folder. The metadata is written last, so a partial save is never loaded."""
    spark = lookup.summary.sparkSession
    lookup.summary.write.parquet(f"{model_dir}/locality_lookup")
    if isinstance(model, FormulaModel):
        metadata = {"formula": model.parameters}
    else:
        features, values = zip(*model.trees, strict=True)
        trees_table = pa.table(
            {"tree": range(len(model.trees)), "features": features, "values": values}
        )
        spark.createDataFrame(trees_table, _TREES_SCHEMA).write.parquet(
            f"{model_dir}/trees"
        )
        metadata = {
            "property_types": list(model.encoder.property_types),
            "trees": len(model.trees),
            **{name: getattr(model, name) for name in _PLAIN_FIELDS},
        }
    Location(spark, f"{model_dir}/model.json").create_json(metadata)


def load_model(spark: SparkSession, model_dir: str) -> FormulaModel | TreeEnsemble:
    """Load a model written by `save_model`. Raises ModelLoadError if it is missing or corrupt."""
    location = Location(spark, f"{model_dir}/model.json")
    if not location.exists():
        raise ModelLoadError("no model was saved for this run")
    try:
        metadata = location.read_json()
        if "formula" in metadata:
            return FormulaModel.from_parameters(metadata["formula"])
        encoder = Encoder(metadata["property_types"])
        trees = _read_trees(spark, f"{model_dir}/trees", metadata["trees"])
        return TreeEnsemble(
            encoder=encoder,
            trees=trees,
            **{name: metadata[name] for name in _PLAIN_FIELDS},
        )
    except (KeyError, ValueError, PySparkException, Py4JJavaError) as error:
        raise ModelLoadError(
            f"its files are damaged ({type(error).__name__})"
        ) from error


def load_lookup(spark: SparkSession, model_dir: str) -> LocalityLookup:
    """Load the snapshot of the locality lookup taken when the model was trained."""
    return LocalityLookup.from_summary(
        spark.read.parquet(f"{model_dir}/locality_lookup")
    )


def _read_trees(spark: SparkSession, path: str, expected_count: int) -> list[Tree]:
    """Collect the saved trees to the driver. Their size depends on tree count and depth, not on training set size."""
    trees_table = (
        spark.read.schema(_TREES_SCHEMA).parquet(path).toArrow().sort_by("tree")
    )
    if trees_table.num_rows != expected_count:
        raise ModelLoadError(
            f"it has {trees_table.num_rows} trees instead of {expected_count}"
        )
    tree_rows = zip(trees_table["features"], trees_table["values"], strict=True)
    return [
        (features.values.to_numpy(), values.values.to_numpy())
        for features, values in tree_rows
    ]
