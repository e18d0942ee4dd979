"""Test that every query with an exact result matches its plain SQL reference on clean and corrupted tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from evenkeel import plain_sql
from evenkeel.catalog import discover_queries
from tests.compare import assert_matches_sql, get_physical_plan

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in plain_sql.statement_files()]
SLOW_OPERATORS = re.compile(
    r"EvalPython|InPandas|InArrow|CartesianProduct|BroadcastNestedLoopJoin"
)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_root, odd_dir):
    """Run the selected comparisons in a thread pool, since a single comparison leaves most cores idle."""
    data_dirs = {"sample": str(sample_root / "sf0.01"), "corrupted": odd_dir}

    def run_comparison(name: str, tables: str) -> tuple[int, str]:
        result_df = QUERIES[name](spark, data_dirs[tables])
        return assert_matches_sql(
            result_df, plain_sql.build_statement(name), data_dirs[tables]
        ), get_physical_plan(result_df)

    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_query_equals_plain_sql"
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(run_comparison, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "corrupted"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_equals_plain_sql(request, comparisons, name, tables):
    row_count, plan = comparisons[request.node.name].result()
    assert row_count > 0
    assert not SLOW_OPERATORS.search(plan)


def test_only_estimates_models_and_replays_lack_reference_sql():
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == {
        "allocation_clusters",
        "buy_limit_model",
        "drift_quantiles",
        "live_log_status",
        "order_refusal_model",
        "rebalance_backtest",
        "silent_failure_score",
        "ticker_reach",
    }
