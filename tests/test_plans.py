"""Physical plan checks: no cartesian products, no per-row Python, no single-partition funnels."""

import contextlib
import io

import pytest

from compare import data_dir
from stockflow.plans import access, audit, catalog, integrity, stock

JOBS = [
    access.active_users, access.users_without_permissions, access.unauthorized_actions,
    access.actions_by_inactive_users, catalog.category_tree, catalog.category_rollup,
    integrity.check_not_null, integrity.check_lengths, integrity.check_enum,
    integrity.check_predicates, integrity.check_primary_key, integrity.check_unique,
    integrity.check_foreign_keys, integrity.check_json, stock.completed_stock_levels,
    stock.running_balance, stock.first_overdraft, stock.reconcile_stock, stock.stock_as_of,
    stock.backdated_movements, stock.balance_lookup, stock.refusal_summary, stock.transfer_legs,
    stock.product_stock_totals, stock.low_stock_alerts, stock.find_transfers,
    stock.find_movements, stock.find_products, stock.warehouse_stock_value,
    stock.transfer_backlog, stock.transfer_shortfalls, stock.movement_daily_summary,
    stock.dead_stock, stock.never_stocked_products, stock.approx_distinct_products,
    stock.approx_quantity_quantiles, audit.audit_field_diffs, audit.audit_as_of,
    audit.audit_activity_by_user,
]


def _plan(df, mode: str = "simple") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode=mode)
    return buffer.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan  # row-at-a-time Python UDFs
    assert "SinglePartition" not in plan


def test_top_k_funnels_only_k_rows(spark):
    plan = _plan(stock.top_moving_products(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject(limit=20" in plan


def test_lookups_push_filters_into_the_scan(spark):
    plan = _plan(stock.find_movements(spark, data_dir("sf0.001")), "formatted")
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "EqualTo(product_id,7)" in pushed[0]
    assert "EqualTo(warehouse_id,3)" in pushed[0] and "LessThan(movement_date," in pushed[0]
