"""Test model fitting, saving and promotion.

These tests use the production candidates' code with fewer trees; `test_full_size_models.py` runs them at full size.
"""

from dataclasses import replace

import pytest
from hearthline.models import studies
from hearthline.models.candidates import GradientBoosting, RandomForest, LeastSquares
from hearthline.operators.features import is_holdout
from hearthline.plans.refresh import ALL_TABLES
from hearthline.queries import inputs
from hearthline.sources.namespace import Namespace
from tests import samples
from tests.compare import column

SMALL_MODELS = {
    "ridge": LeastSquares(alpha=1.0),
    "forest": RandomForest(trees=5, depth=6),
    "boosting": GradientBoosting(trees=6, depth=3, rate=0.5),
    "log": GradientBoosting(trees=6, depth=3, rate=0.5, label="log_price"),
}


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    listings = [
        *samples.generate_listings(400),
        samples.make_listing(locality=None),
        samples.make_listing(locality="", latitude=38.0),
    ]
    return inputs.build_listing_features(
        spark,
        samples.write_tables(tmp_path_factory.mktemp("market"), listings=listings),
    )


@pytest.mark.parametrize(
    ("errors", "expected"),
    [
        ([5, 4, 3], (2, 2)),
        ([5, 3, 3, 4, 1], (1, 3)),
        ([5, 6, 4, 5], (2, 3)),
        ([1], (0, 0)),
    ],
)
def test_find_early_stopping_point(errors, expected):
    assert studies.find_early_stopping_point(errors, patience=2) == expected
