"""Plan shape: no Cartesian products or nested-loop joins, and Python only where a job
needs it (Unicode folding of document text)."""

from __future__ import annotations

import pytest

from tessera.plans import messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark, small):
    from tessera.plans import retail

    plan = _plan(retail.department_revenue_frame(spark, small))
    assert "Not(In(order_status, [CANCELED,SUSPECTED_FRAUD]" in plan
    assert "ReadSchema: struct<order_item_order_id:bigint,order_item_product_id:int,order_item_subtotal:float>" in plan
    assert "BroadcastHashJoin" in plan


def test_basket_pairs_shuffle_order_lines_once(spark, small):
    from tessera.plans import retail

    plan = _plan(retail.basket_pairs(spark, small))
    assert "Join" not in plan and plan.count("Exchange") == 1
