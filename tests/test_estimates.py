"""Check sketch and model error on a test dataset using exact results and held-out rows."""

import numpy as np
import pytest

from tablewash.models import imputation
from tablewash.queries.inputs import read_catalog
from tablewash.queries.sql import load_statements
from tablewash.sources.dataset import read_table
from tests.support import dataset

STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def folder() -> str:
    return dataset("sf0.01")


def assert_close_counts(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=0.03, abs=1
    )


def test_imputation_models_outperform_baselines(spark, folder):
    _, revenue_metrics = imputation.impute_revenue(read_catalog(spark, folder))
    _, genre_metrics = imputation.impute_genre(read_catalog(spark, folder))
    assert revenue_metrics.model < 0.7 * revenue_metrics.baseline
    assert genre_metrics.model > genre_metrics.baseline + 0.1
