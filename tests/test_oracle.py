"""Every job with an exact result agrees with its plain-SQL statement on the test tables."""

import pytest

from sheetlake.plans import attribution, landing
from sheetlake.statements import available, statement
from tests import oracle

FOLDERS = ("sf0.001", "odd")


def _job(name):
    return getattr(attribution, name, None) or getattr(landing, name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_job_matches_statement(spark, data_root, folder, name):
    tables = data_root / folder
    result = oracle.diff(_job(name)(spark, str(tables)), statement(name), tables)
    assert result["columns_equal"], (result["spark_columns"], result["sql_columns"])
    assert result["n_only_spark"] == 0 and result["n_only_sql"] == 0, result
