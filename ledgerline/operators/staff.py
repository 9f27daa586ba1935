"""Staff hierarchy: the top of each employee's management chain.

The chain is resolved by pointer jumping: every employee keeps a pointer up
the chain and the distance it covers; each round joins the pointers with
themselves, so every unresolved pointer doubles its reach. A chain of any
length resolves in ``ceil(log2(n)) + 1`` rounds of one equi-join each, with
no per-employee recursion on the driver. Whatever is still unresolved after
that many rounds is on a loop; a pointer to an id missing from the table
marks the chain broken. Lineage is cut with ``checkpoint()`` every few
rounds so plans stay small for deep hierarchies.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, TOP, BROKEN = "open", "top", "broken"
CHECKPOINT_EVERY = 4


def _initial(employees: DataFrame) -> DataFrame:
    is_top = F.col("manager_id").isNull()
    return employees.select(
        "employee_id",
        F.when(is_top, F.col("employee_id")).otherwise(F.col("manager_id")).alias("up"),
        F.when(is_top, F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(is_top, F.lit(TOP)).otherwise(F.lit(OPEN)).alias("state"),
    )


def _jump(chains: DataFrame) -> DataFrame:
    """One round: each open pointer moves to its target's pointer."""
    target = chains.select(F.col("employee_id").alias("t_id"), F.col("up").alias("t_up"),
                           F.col("dist").alias("t_dist"), F.col("state").alias("t_state"))
    joined = chains.join(target, F.col("up") == F.col("t_id"), "left")
    is_open = F.col("state") == OPEN
    missing = F.col("t_id").isNull()
    resolves = F.col("t_state") == TOP
    return joined.select(
        "employee_id",
        F.when(is_open & ~missing, F.col("t_up")).otherwise(F.col("up")).alias("up"),
        F.when(is_open & ~missing, F.col("dist") + F.col("t_dist"))
        .otherwise(F.col("dist")).alias("dist"),
        F.when(~is_open, F.col("state"))
        .when(missing | (F.col("t_state") == BROKEN), F.lit(BROKEN))
        .when(resolves, F.lit(TOP))
        .otherwise(F.lit(OPEN)).alias("state"),
    )


def employee_reporting_chain(employees: DataFrame) -> DataFrame:
    """Per employee: the top manager of the chain, levels up to it, direct reports.

    Top and depth are NULL when the chain loops or reaches an unknown id.
    """
    staff = employees.select("employee_id", "manager_id")
    n = staff.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    chains = _initial(staff)
    for i in range(rounds):
        chains = _jump(chains)
        if (i + 1) % CHECKPOINT_EVERY == 0:
            chains = chains.checkpoint()
    reports = staff.where(F.col("manager_id").isNotNull()).groupBy("manager_id") \
        .agg(F.count(F.lit(1)).alias("direct_reports"))
    resolved = F.col("state") == TOP
    return chains.join(reports, F.col("employee_id") == F.col("manager_id"), "left").select(
        "employee_id",
        F.when(resolved, F.col("up")).cast("bigint").alias("top_manager_id"),
        F.when(resolved, F.col("dist")).cast("int").alias("depth"),
        F.coalesce(F.col("direct_reports"), F.lit(0)).cast("bigint").alias("direct_reports"),
    )


# Reference SQL (DuckDB dialect) walking each chain with a recursive query,
# used by the tests.
EMPLOYEE_REPORTING_CHAIN_SQL = """
WITH RECURSIVE walk(start_id, cur_id, steps, path) AS (
  SELECT employee_id, employee_id, 0, [employee_id] FROM employees
  UNION ALL
  SELECT w.start_id, e.manager_id, w.steps + 1, list_append(w.path, e.manager_id)
  FROM walk w JOIN employees e ON e.employee_id = w.cur_id
  WHERE e.manager_id IS NOT NULL AND NOT list_contains(w.path, e.manager_id)
),
last AS (SELECT start_id, arg_max(cur_id, steps) AS cur, MAX(steps) AS steps
         FROM walk GROUP BY start_id),
res AS (SELECT l.start_id,
               CASE WHEN e.employee_id IS NOT NULL AND e.manager_id IS NULL THEN l.cur END AS top,
               CASE WHEN e.employee_id IS NOT NULL AND e.manager_id IS NULL THEN l.steps END
                 AS depth
        FROM last l LEFT JOIN employees e ON e.employee_id = l.cur),
dr AS (SELECT manager_id, COUNT(*) AS n FROM employees WHERE manager_id IS NOT NULL
       GROUP BY manager_id)
SELECT res.start_id AS employee_id, CAST(res.top AS BIGINT) AS top_manager_id,
       CAST(res.depth AS INTEGER) AS depth, CAST(COALESCE(dr.n, 0) AS BIGINT) AS direct_reports
FROM res LEFT JOIN dr ON dr.manager_id = res.start_id
"""
