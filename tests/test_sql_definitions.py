"""Tests that every batch query with a SQL definition returns the same result as that SQL."""

import importlib
import pkgutil

import pytest

from shelfwatch import plans
from tests.compare import assert_matches_sql


def get_sql_definitions():
    """Yield each query with the matching constant from its sibling SQL module. Streams are tested separately."""
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith("streams_sql"):
            sql_module, query_module = map(
                importlib.import_module, (module.name, module.name.removesuffix("_sql"))
            )
            for name, query in vars(query_module).items():
                if getattr(
                    query, "__module__", None
                ) == query_module.__name__ and hasattr(sql_module, name.upper()):
                    yield pytest.param(
                        query, getattr(sql_module, name.upper()), id=name
                    )


@pytest.mark.parametrize(("query", "sql"), list(get_sql_definitions()))
def test_query_matches_sql_definition(spark, mixed_dir, query, sql):
    assert_matches_sql(query(spark, mixed_dir), mixed_dir, sql)
