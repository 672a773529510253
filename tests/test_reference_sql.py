"""Each query against its reference SQL in DuckDB, on two sets of stored tables.

``odd`` holds nulls, repeated rows and repeated keys; ``sf0.01`` is a larger
regular sample.
"""

from __future__ import annotations

import os

import pytest

from jobtrail.plans import queries
from jobtrail.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same
from tests.conftest import data_root

JSON_COLUMNS = {"delivery_messages": ("message",)}


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, name, tables):
    location = os.path.join(data_root(), tables)
    df = getattr(queries, name)(spark, location)
    assert_same(df, location, REFERENCE_SQL[name], JSON_COLUMNS.get(name, ()))
