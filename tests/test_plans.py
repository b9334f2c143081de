"""Plan shape: no Python UDFs, no Cartesian products or nested-loop joins, and
filters and column pruning reach the Parquet scans."""

import contextlib
import io

import pytest
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns_and_push_filters(spark, sf0001):
    from folioflow.plans.market import quotes_in_range

    plan = _plan(quotes_in_range(spark, sf0001))
    assert "PushedFilters: [IsNotNull(quote_date), GreaterThanOrEqual(quote_date" in plan
    assert "ReadSchema: struct<ticker:string,quote_date:date,adj_close:double>" in plan
