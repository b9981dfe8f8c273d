"""Delivery checks against their reference SQL on the sf0.01 tables and the odd tables."""

import os

import pytest

from cuespark.plans import deliveries as D

from .conftest import data_root
from .oracle import assert_same_rows

CASES = [
    (D.validate_subtitle_deliveries, D.VALIDATE_SUBTITLE_DELIVERIES_SQL),
    (D.duplicate_deliveries, D.DUPLICATE_DELIVERIES_SQL),
    (D.current_subtitle_versions, D.CURRENT_SUBTITLE_VERSIONS_SQL),
    (D.late_deliveries, D.LATE_DELIVERIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, query, sql, folder):
    tables = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, tables), sql, tables)
