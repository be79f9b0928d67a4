"""Plan checks: no Python UDFs or cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest

from hatloom.plans import accounts, attendance, costing, production, stock

JOBS = [
    costing.cogs_report, production.bom_variance_root_report, production.bom_variance_detail_report,
    production.theoretical_bom_report, stock.stock_ledger_fg_report, stock.stock_availability_check,
    stock.stock_balance_audit, stock.stock_value_by_warehouse_month, attendance.overnight_checkins,
    accounts.gl_trial_balance, accounts.invoice_status_refresh,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_or_cartesian(spark, tiny_dir, job):
    text = plan_text(job(spark, tiny_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in text, bad


def test_ledger_is_cut_down_before_it_is_shuffled(spark, tiny_dir):
    """Above every scan of the ledger, the join with the requested keys comes before any exchange."""
    lines = plan_text(stock.stock_availability_check(spark, tiny_dir)).split("+- == Initial Plan ==")[-1].splitlines()
    scans = [i for i, line in enumerate(lines) if "qty_after_transaction" in line and "FileScan" in line]
    assert scans
    for i in scans:
        above = [line for line in lines[:i] if "Exchange" in line or "LeftSemi" in line]
        assert "BroadcastHashJoin" in above[-1] and "LeftSemi" in above[-1], above[-1]


def test_balance_audit_reads_the_ledger_once_and_shuffles_it_twice(spark, tiny_dir):
    plan = plan_text(stock.stock_balance_audit(spark, tiny_dir)).split("+- == Initial Plan ==")[-1]
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


def test_filters_and_columns_reach_the_scan(spark, tiny_dir):
    text = plan_text(costing.cost_pools(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(company), IsNotNull(posting_date), EqualTo(company" in text
    assert "ReadSchema: struct<posting_date:date,account:string,company:string,debit_in_account_currency" in text
