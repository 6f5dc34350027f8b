"""Models stored as plain parameters and scored as a Spark SQL expression.

The predicted price is the sum of the intercept, the weighted features and one leaf value per tree. The root is node 1.
Node n branches to 2n if its feature is <= its threshold and to 2n + 1 otherwise. A node without a feature is a leaf.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr

from hearthline.errors import ModelLoadError
from hearthline.models.encoding import INDICATOR_PREFIX
from hearthline.schema import NUMERIC_FEATURES

Parameters = Mapping[str, Any]


@dataclass(frozen=True)
class FormulaModel:
    parameters: Parameters
    expression: str

    @classmethod
    def from_parameters(cls, parameters: Parameters) -> "FormulaModel":
        """Validate the intercept, terms and nodes and compile them to SQL. Raises ModelLoadError if any is invalid."""
        intercept = _double_literal(_get_required_field(parameters, "intercept"))
        terms = [
            f"{_double_literal(_get_required_field(term, 'weight'))} * {_feature_sql(_get_required_field(term, 'feature'))}"
            for term in _get_required_field(parameters, "terms")
        ]
        price_sql = _balanced_sum_sql(
            [intercept, *terms, *_trees(_get_required_field(parameters, "nodes"))]
        )
        # The lambda excludes the trees from whole-stage codegen, where they would exceed the Java method size limit.
        # The projection is still compiled, but into methods small enough for the JIT.
        not_null_sql = f"forall(array({', '.join(NUMERIC_FEATURES)}), _value -> _value IS NOT NULL)"
        return cls(parameters, f"if({not_null_sql}, {price_sql}, NULL)")

    @classmethod
    def linear(cls, intercept: float, weights: Mapping[str, float]) -> "FormulaModel":
        terms = [
            {"feature": feature, "weight": weight}
            for feature, weight in weights.items()
        ]
        return cls.from_parameters(
            {"intercept": intercept, "terms": terms, "nodes": []}
        )

    def price(self) -> Column:
        return expr(self.expression)


def _trees(nodes: Sequence[Parameters | None]) -> list[str]:
    """Compile each tree to a nested SQL conditional. All nodes are validated, including unreachable ones."""
    nodes_by_key = {
        (_get_required_field(node, "tree"), _get_required_field(node, "node")): node
        for node in nodes
    }
    if len(nodes_by_key) < len(nodes):
        raise ModelLoadError("a tree node is stored twice")

    compiled: dict[tuple[int, int], str] = {}

    def get_subtree_sql(tree_id: int, node_id: int) -> str:
        if (tree_id, node_id) not in nodes_by_key:
            raise ModelLoadError(f"tree {tree_id} lacks node {node_id}")
        return compiled.get((tree_id, node_id), "")

    # Children have higher IDs than their parent, so descending order compiles them first.
    for (tree_id, node_id), node in sorted(
        nodes_by_key.items(), key=lambda item: item[0], reverse=True
    ):
        if node.get("feature") is None:
            compiled[tree_id, node_id] = _double_literal(
                _get_required_field(node, "leaf")
            )
        else:
            condition = f"{_feature_sql(node['feature'])} <= {_double_literal(_get_required_field(node, 'threshold'))}"
            # A comparison with a NaN threshold must be false, but Spark treats every value as <= NaN.
            condition = "false" if math.isnan(node["threshold"]) else condition
            compiled[tree_id, node_id] = (
                f"if({condition}, {get_subtree_sql(tree_id, 2 * node_id)}, {get_subtree_sql(tree_id, 2 * node_id + 1)})"
            )
    return [
        get_subtree_sql(tree_id, 1)
        for tree_id in sorted({tree_id for tree_id, _ in nodes_by_key})
    ]


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced binary expression, which keeps nesting shallow for large ensembles."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


def _get_required_field(record: Parameters | None, field: str) -> Any:
    if record is None or record.get(field) is None:
        raise ModelLoadError(f"a value for {field} is missing")
    return record[field]


def _double_literal(value: float) -> str:
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def _feature_sql(name: str) -> str:
    if name in NUMERIC_FEATURES:
        return f"double({name})"
    if name.startswith(INDICATOR_PREFIX):
        # The property type comes from stored data, so hex-encode it to prevent SQL injection.
        return f"double(property_type <=> string(X'{name.removeprefix(INDICATOR_PREFIX).encode().hex()}'))"
    raise ModelLoadError(f"the feature {name!r} is unknown")
