"""Check that each plan with a SQL equivalent returns the same rows on sample, edge-case and empty datasets."""

from importlib import resources

import pytest

from feedtide.cli.commands import PLANS
from feedtide.plans import sql
from tests.support import assert_matches_sql

SQL_FILES = {
    file.name.removesuffix(".sql")
    for file in resources.files(sql).iterdir()
    if file.name.endswith(".sql")
}


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", sorted(SQL_FILES & set(PLANS)))
def test_plan_matches_sql(spark, datasets, name, data):
    assert_matches_sql(
        PLANS[name](spark, datasets[data]), sql.load_statement(name), datasets[data]
    )
