"""Every query that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from airshed.plans import queries
from airshed.plans.reference_sql import reference_sql
from tests.compare import assert_same, duck

QUERY_FUNCTIONS = {name: getattr(queries, "observations_view" if name == "observations" else name)
                   for name in reference_sql()}


@pytest.mark.parametrize("name", sorted(QUERY_FUNCTIONS))
def test_matches_reference_sql(spark, sf_small, name):
    df = QUERY_FUNCTIONS[name](spark, sf_small)
    assert_same(df, duck(sf_small), reference_sql()[name])


@pytest.mark.parametrize("name", sorted(QUERY_FUNCTIONS))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = QUERY_FUNCTIONS[name](spark, odd)
    assert_same(df, duck(odd), reference_sql()[name])
