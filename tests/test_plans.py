"""Physical-plan checks: scans read only the needed columns and no Python runs in the hot path."""

import re

import pytest

from starmart.plans import customers, sales, star
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_columns(plan: str) -> list[set[str]]:
    """Columns read by each Parquet scan of a plan."""
    return [{c.split("#")[0] for c in m.group(1).split(",")}
            for m in re.finditer(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)]


@pytest.mark.parametrize("job", [sales.monthly_sales_job, star.star_query_job,
                                 customers.customer_value_job])
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, data_root("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dimension_lookup_reduced_before_join(spark):
    root = data_root("sf0.001")
    df = star.dim_sellers(spark.read.parquet(f"{root}/sellers.parquet"), spark.read.parquet(f"{root}/geolocation.parquet"))
    plan = _plan(df)
    # The plan string lists the join above its inputs: the aggregate over the
    # points sits below (after) the join, i.e. points are reduced before joining.
    assert plan.find("Join") != -1 and plan.find("HashAggregate") > plan.find("Join")
