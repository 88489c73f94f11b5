"""Supervisor chains: the team hierarchy and the supervisor admission check.

Both follow ``supervisor_id`` upward. Chains are resolved by pointer jumping:
each round, every unresolved employee either adopts the answer of the
employee its pointer reaches, or moves its pointer to that employee's
pointer, doubling the distance covered. A chain of length L resolves in about
log2(L) rounds, each one shuffle join of the unresolved rows with the state;
the state is checkpointed every round so that lineage stays short and a lost
executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import shared_dir

_STATE = "id long, ptr long, dist long, done boolean, ok boolean, root long, depth long"


def _resolve(spark: SparkSession, state: DataFrame, max_dist: int | None) -> DataFrame:
    """Pointer-jump until every row is done.

    ``state`` columns: id, ptr, dist, done, ok, root, depth. A done row carries
    its answer (ok, root, depth); an open row points at ``ptr``, ``dist`` steps
    up its chain. Adopting from a done row adds the distance to its depth.
    Rows still open after their distance exceeds ``max_dist`` lie on or lead
    into a cycle and are closed as not ok.
    """
    shared_dir(spark)
    state = state.checkpoint()
    while True:
        open_rows = state.where(~F.col("done"))
        if open_rows.isEmpty():
            return state
        target = state.select(
            F.col("id").alias("t_id"), F.col("ptr").alias("t_ptr"), F.col("dist").alias("t_dist"),
            F.col("done").alias("t_done"), F.col("ok").alias("t_ok"), F.col("root").alias("t_root"),
            F.col("depth").alias("t_depth"),
        )
        stepped = open_rows.join(target, F.col("ptr") == F.col("t_id"), "left")
        adopt = F.col("t_done")
        new_dist = F.col("dist") + F.col("t_dist")
        cycled = F.lit(False) if max_dist is None else (~adopt & (new_dist > F.lit(max_dist)))
        moved = stepped.select(
            "id",
            F.when(adopt | cycled, F.lit(None)).otherwise(F.col("t_ptr")).alias("ptr"),
            F.when(adopt | cycled, F.col("dist")).otherwise(new_dist).alias("dist"),
            (adopt | cycled).alias("done"),
            F.when(adopt, F.col("t_ok")).when(cycled, F.lit(False)).alias("ok"),
            F.when(adopt & F.col("t_ok"), F.col("t_root")).alias("root"),
            F.when(adopt & F.col("t_ok"), F.col("dist") + F.col("t_depth")).alias("depth"),
        )
        state = state.where(F.col("done")).unionByName(moved).checkpoint()


def employee_hierarchy(spark: SparkSession, employees: DataFrame) -> DataFrame:
    """Each employee's top manager (root_id), depth below it, and direct report count.

    Chains that reach an unknown id or run into a cycle (a self-reference
    included) are broken: root_id and depth are null for every employee on them.
    """
    staff = employees.select("employee_id", "supervisor_id")
    known = staff.select(F.col("employee_id").alias("_sup"), F.lit(True).alias("_known"))
    n_staff = staff.count()
    start = staff.join(known, F.col("supervisor_id") == F.col("_sup"), "left").select(
        F.col("employee_id").alias("id"),
        F.when(F.col("_known"), F.col("supervisor_id")).alias("ptr"),
        F.lit(1).cast("long").alias("dist"),
        (F.col("supervisor_id").isNull() | F.col("_known").isNull()).alias("done"),
        F.when(F.col("supervisor_id").isNull(), F.lit(True)).when(F.col("_known").isNull(), F.lit(False)).alias("ok"),
        F.when(F.col("supervisor_id").isNull(), F.col("employee_id")).alias("root"),
        F.when(F.col("supervisor_id").isNull(), F.lit(0)).cast("long").alias("depth"),
    )
    resolved = _resolve(spark, start, max_dist=n_staff)
    reports = (
        staff.where(F.col("supervisor_id").isNotNull())
        .groupBy(F.col("supervisor_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("n_reports"))
    )
    return resolved.join(reports, "id", "left").select(
        F.col("id").alias("employee_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int").alias("depth"),
        F.coalesce(F.col("n_reports"), F.lit(0)).cast("bigint").alias("n_reports"),
    )


def supervisor_acceptance(spark: SparkSession, employees: DataFrame) -> DataFrame:
    """Which employees a store demanding an existing supervisor accepts, inserting in id order.

    Accepted: supervisor null, or the supervisor is an accepted employee with a
    smaller id (it arrived earlier). Ids strictly fall along valid pointers, so
    chains have no cycles.
    """
    staff = employees.select("employee_id", "supervisor_id")
    known = staff.select(F.col("employee_id").alias("_sup"), F.lit(True).alias("_known"))
    start = staff.join(known, F.col("supervisor_id") == F.col("_sup"), "left").select(
        F.col("employee_id").alias("id"),
        F.col("supervisor_id").alias("_s"),
        F.col("_known"),
    )
    valid_ptr = F.col("_known") & (F.col("_s") < F.col("id"))
    start = start.select(
        "id",
        F.when(valid_ptr, F.col("_s")).alias("ptr"),
        F.lit(1).cast("long").alias("dist"),
        (F.col("_s").isNull() | ~F.coalesce(valid_ptr, F.lit(False))).alias("done"),
        F.when(F.col("_s").isNull(), F.lit(True)).when(~F.coalesce(valid_ptr, F.lit(False)), F.lit(False)).alias("ok"),
        F.lit(None).cast("long").alias("root"),
        F.lit(None).cast("long").alias("depth"),
    )
    resolved = _resolve(spark, start, max_dist=None)
    return staff.join(resolved.select(F.col("id").alias("employee_id"), F.col("ok").alias("accepted")), "employee_id")


def team_order_counts(spark: SparkSession, employees: DataFrame, orders: DataFrame) -> DataFrame:
    """Employees, deepest level and orders per team (everyone under one top manager)."""
    teams = employee_hierarchy(spark, employees)
    per_employee = (
        orders.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        teams.join(per_employee, "employee_id", "left")
        .groupBy("root_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_employees"),
            F.max("depth").cast("int").alias("max_depth"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_orders"),
        )
    )


# Oracles in DuckDB SQL over the stored tables, registered as views.

EMPLOYEE_HIERARCHY_SQL = """
WITH RECURSIVE walk(employee_id, node, cur, depth, path) AS (
  SELECT employee_id, employee_id, supervisor_id, 0, [employee_id] FROM employees
  UNION ALL
  SELECT w.employee_id, e.employee_id, e.supervisor_id, w.depth + 1, list_append(w.path, e.employee_id)
  FROM walk w JOIN employees e ON e.employee_id = w.cur
  WHERE NOT list_contains(w.path, e.employee_id)),
roots AS (SELECT employee_id, node AS root_id, depth FROM walk WHERE cur IS NULL),
reports AS (SELECT supervisor_id, count(*) AS n FROM employees GROUP BY supervisor_id)
SELECT e.employee_id, r.root_id, CAST(r.depth AS INTEGER) AS depth, coalesce(rep.n, 0) AS n_reports
FROM employees e LEFT JOIN roots r ON r.employee_id = e.employee_id
LEFT JOIN reports rep ON rep.supervisor_id = e.employee_id
"""

CHECK_SUPERVISOR_SQL = """
WITH RECURSIVE acc(employee_id) AS (
  SELECT employee_id FROM employees WHERE supervisor_id IS NULL
  UNION ALL
  SELECT e.employee_id FROM employees e JOIN acc a ON e.supervisor_id = a.employee_id
  WHERE e.supervisor_id < e.employee_id)
SELECT e.employee_id, e.supervisor_id, e.employee_id IN (SELECT employee_id FROM acc) AS accepted
FROM employees e
"""

TEAM_ORDER_COUNTS_SQL = f"""
WITH h AS ({EMPLOYEE_HIERARCHY_SQL}),
n AS (SELECT employee_id, count(*) AS n FROM sales_orders WHERE employee_id IS NOT NULL GROUP BY employee_id)
SELECT h.root_id, count(*) AS n_employees, CAST(max(h.depth) AS INTEGER) AS max_depth,
       CAST(coalesce(sum(n.n), 0) AS BIGINT) AS n_orders
FROM h LEFT JOIN n ON n.employee_id = h.employee_id
GROUP BY h.root_id
"""
