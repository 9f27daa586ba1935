"""Plan checks: filters and projections reach the Parquet scans, aggregates stay hash-based.

These hold the query plans to the shape that scales: narrow scans, pushed
predicates, partial (map-side) aggregation and no Python in the hot path.
"""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from ledgerline.operators import sales, staging
from ledgerline.plans import jobs
from ledgerline.sources.raw import RawLayer

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython")
PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    """The formatted physical plan, whose scan details are not shortened."""
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_mart_reads_only_needed_columns_and_aggregates_by_hash(spark, sf001):
    raw = RawLayer(spark, sf001)
    mart = sales.monthly_sales_summary(staging.stg_order_items(raw.order_items),
                                       staging.stg_orders(raw.orders),
                                       staging.stg_products(raw.products))
    plan = _plan(mart)
    schemas = _read_schemas(plan)
    assert "order_item_id:bigint,order_id:bigint,product_id:bigint,price_usd:double" in schemas
    assert "order_id:bigint,created_at:timestamp_ntz" in schemas
    assert "product_id:bigint,product_name:string" in schemas
    assert not any("is_primary_item" in s for s in schemas)
    assert "partial_sum(price_usd" in plan
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan
    assert not any(node in plan for node in PYTHON_NODES + PAIRWISE_NODES)


def test_product_month_filter_reaches_the_scans(spark, sf001):
    lines = jobs.filter_product_month(spark, sf001, "Woolly Bear Plush", "2024-06")
    plan = _plan(lines)
    assert "GreaterThanOrEqual(created_at,2024-06-01T00:00)" in plan
    assert "LessThan(created_at,2024-07-01T00:00)" in plan
    assert "EqualTo(product_name,Woolly Bear Plush)" in plan
    assert not any(node in plan for node in PYTHON_NODES + PAIRWISE_NODES)


def test_orphan_counts_form_no_pairwise_join(spark, sf001):
    plan = _plan(jobs.orphan_references(spark, sf001))
    assert "LeftAnti" in plan
    assert not any(node in plan for node in PYTHON_NODES + PAIRWISE_NODES)
