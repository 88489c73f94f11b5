"""Constraint checks over the stored ledger tables.

Every check returns violation rows keyed by ``table_name`` and ``row_key`` so
that all checks can be unioned into one report. Each table is scanned once
per check: the per-column tests are evaluated together into an array of
failures and exploded, rather than one scan per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.keys import key_text, row_key
from ledgerline.operators.hierarchy import supervisor_acceptance
from ledgerline.schema import LEDGER, RULES
from ledgerline.sources.ledger import Ledger


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_not_null(ledger: Ledger) -> DataFrame:
    """One row per stored row and required column that is null."""
    parts = []
    for name, spec in LEDGER.items():
        failures = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required]))
        parts.append(
            ledger.table(name).select(
                F.lit(name).alias("table_name"), row_key(name).alias("row_key"),
                F.explode(failures).alias("column_name"),
            )
        )
    return _union(parts)


def check_domains(ledger: Ledger) -> DataFrame:
    """One row per row and text column whose value is longer than the declared limit."""
    parts = []
    for name, spec in LEDGER.items():
        if not spec.limits:
            continue
        failures = F.array_compact(
            F.array(*[
                F.when(F.char_length(F.col(c)) > n,
                       F.struct(F.lit(c).alias("column_name"), F.char_length(F.col(c)).cast("int").alias("length")))
                for c, n in spec.limits.items()
            ])
        )
        parts.append(
            ledger.table(name)
            .select(F.lit(name).alias("table_name"), row_key(name).alias("row_key"), F.explode(failures).alias("f"))
            .select("table_name", "row_key", "f.column_name", "f.length")
        )
    return _union(parts)


def check_foreign_keys(ledger: Ledger) -> DataFrame:
    """One row per referencing row whose non-null reference matches no parent row (exact match)."""
    parts = []
    for name, spec in LEDGER.items():
        for fk in spec.foreign_keys:
            child = ledger.table(name).where(F.col(fk.column).isNotNull()).select(
                F.lit(name).alias("table_name"),
                row_key(name).alias("row_key"),
                F.lit(fk.column).alias("column_name"),
                key_text(F.col(fk.column), spec.type_of(fk.column)).alias("value"),
                F.col(fk.column).alias("_ref"),
            )
            parent = ledger.table(fk.parent).select(F.col(fk.parent_column).alias("_ref"))
            parts.append(child.join(parent, "_ref", "left_anti").drop("_ref"))
    return _union(parts)


def check_rules(ledger: Ledger) -> DataFrame:
    """One row per row and named value check it fails; a null operand passes."""
    parts = []
    for name in dict.fromkeys(t for t, _, _ in RULES):
        checks = [(rule, predicate) for t, rule, predicate in RULES if t == name]
        failures = F.array_compact(F.array(*[F.when(~F.expr(p), F.lit(r)) for r, p in checks]))
        parts.append(
            ledger.table(name).select(
                F.lit(name).alias("table_name"), row_key(name).alias("row_key"), F.explode(failures).alias("rule")
            )
        )
    return _union(parts)


def check_composite_key(lines: DataFrame) -> DataFrame:
    """Order-line pairs held by more than one row: rows and distinct versions (nulls equal).

    Two partial aggregations: identical rows collapse first (map-side), so a
    pair with many re-deliveries costs one row per version in the shuffle.
    """
    versions = lines.groupBy(*LEDGER["order_lines"].column_names).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("order_id", "product_id")
        .agg(F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


def duplicate_key_rows(lines: DataFrame) -> DataFrame:
    """Every order-line row (each copy) whose pair is held by more than one row."""
    shared = (
        lines.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n")
    )
    return lines.join(shared, ["order_id", "product_id"], "left_semi")


def constraint_violations(spark: SparkSession, ledger: Ledger) -> DataFrame:
    """Every violation of the stored tables, one rule per row."""
    rejected = supervisor_acceptance(spark, ledger.employees).where(~F.col("accepted"))
    parts = [
        check_not_null(ledger).select("table_name", "row_key", F.concat(F.lit("not_null:"), "column_name").alias("rule")),
        check_domains(ledger).select("table_name", "row_key", F.concat(F.lit("length:"), "column_name").alias("rule")),
        check_foreign_keys(ledger).select("table_name", "row_key", F.concat(F.lit("fk:"), "column_name").alias("rule")),
        check_rules(ledger),
        rejected.select(F.lit("employees").alias("table_name"), F.col("employee_id").cast("string").alias("row_key"),
                        F.lit("supervisor").alias("rule")),
        duplicate_key_rows(ledger.order_lines).select(
            F.lit("order_lines").alias("table_name"), row_key("order_lines").alias("row_key"),
            F.lit("duplicate_key").alias("rule")),
    ]
    return _union(parts)


# Oracles in DuckDB SQL over the stored tables, registered as views.

_OL_KEY = "CAST(order_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR) || '|' || strftime(arrived_at, '%Y-%m-%d %H:%M:%S.%f')"

CHECK_NOT_NULL_SQL = f"""
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS row_key, c AS column_name
FROM employees, (VALUES ('employee_id'), ('last_name'), ('first_name')) v(c)
WHERE (c = 'employee_id' AND employee_id IS NULL) OR (c = 'last_name' AND last_name IS NULL)
   OR (c = 'first_name' AND first_name IS NULL)
UNION ALL
SELECT 'categories', CAST(category_id AS VARCHAR), c
FROM categories, (VALUES ('category_id'), ('category_name')) v(c)
WHERE (c = 'category_id' AND category_id IS NULL) OR (c = 'category_name' AND category_name IS NULL)
UNION ALL
SELECT 'customers', customer_id, c
FROM customers, (VALUES ('customer_id'), ('company_name')) v(c)
WHERE (c = 'customer_id' AND customer_id IS NULL) OR (c = 'company_name' AND company_name IS NULL)
UNION ALL
SELECT 'sales_orders', CAST(order_id AS VARCHAR), 'order_id' FROM sales_orders WHERE order_id IS NULL
UNION ALL
SELECT 'products', CAST(product_id AS VARCHAR), c
FROM products, (VALUES ('product_id'), ('product_name'), ('discontinued')) v(c)
WHERE (c = 'product_id' AND product_id IS NULL) OR (c = 'product_name' AND product_name IS NULL)
   OR (c = 'discontinued' AND discontinued IS NULL)
UNION ALL
SELECT 'order_lines', {_OL_KEY}, c
FROM order_lines, (VALUES ('order_id'), ('product_id'), ('unit_price'), ('quantity'), ('discount')) v(c)
WHERE (c = 'order_id' AND order_id IS NULL) OR (c = 'product_id' AND product_id IS NULL)
   OR (c = 'unit_price' AND unit_price IS NULL) OR (c = 'quantity' AND quantity IS NULL)
   OR (c = 'discount' AND discount IS NULL)
"""


def _domains_sql() -> str:
    selects = []
    for name, spec in LEDGER.items():
        (key,) = spec.key if name != "order_lines" else ("",)
        if not spec.limits:
            continue
        key_expr = key if spec.type_of(key) == "string" else f"CAST({key} AS VARCHAR)"
        for column, limit in spec.limits.items():
            selects.append(
                f"SELECT '{name}' AS table_name, {key_expr} AS row_key, '{column}' AS column_name, "
                f"CAST(length({column}) AS INTEGER) AS length FROM {name} WHERE length({column}) > {limit}"
            )
    return "\nUNION ALL\n".join(selects)


CHECK_DOMAINS_SQL = _domains_sql()

CHECK_FOREIGN_KEYS_SQL = f"""
SELECT 'sales_orders' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'customer_id' AS column_name,
       customer_id AS value
FROM sales_orders o WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'sales_orders', CAST(order_id AS VARCHAR), 'employee_id', CAST(employee_id AS VARCHAR)
FROM sales_orders o WHERE employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = o.employee_id)
UNION ALL
SELECT 'products', CAST(product_id AS VARCHAR), 'category_id', CAST(category_id AS VARCHAR)
FROM products p WHERE category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = p.category_id)
UNION ALL
SELECT 'order_lines', {_OL_KEY}, 'order_id', CAST(order_id AS VARCHAR)
FROM order_lines l WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.order_id = l.order_id)
UNION ALL
SELECT 'order_lines', {_OL_KEY}, 'product_id', CAST(product_id AS VARCHAR)
FROM order_lines l WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
"""

CHECK_RULES_SQL = f"""
SELECT 'products' AS table_name, CAST(product_id AS VARCHAR) AS row_key, 'list_price_nonnegative' AS rule
FROM products WHERE list_price < 0
UNION ALL
SELECT 'products', CAST(product_id AS VARCHAR), 'stock_nonnegative' FROM products WHERE units_in_stock < 0
UNION ALL
SELECT 'order_lines', {_OL_KEY}, 'discount_range' FROM order_lines WHERE discount < 0 OR discount > 1
UNION ALL
SELECT 'order_lines', {_OL_KEY}, 'quantity_positive' FROM order_lines WHERE quantity <= 0
UNION ALL
SELECT 'order_lines', {_OL_KEY}, 'unit_price_nonnegative' FROM order_lines WHERE unit_price < 0
"""

CHECK_COMPOSITE_KEY_SQL = """
SELECT order_id, product_id, count(*) AS n_rows,
       count(DISTINCT (order_id, product_id, unit_price, quantity, discount, arrived_at)) AS n_versions
FROM order_lines GROUP BY order_id, product_id HAVING count(*) > 1
"""


def require_none(violations: DataFrame, what: str = "constraint") -> DataFrame:
    """``violations`` unchanged, but evaluating it fails on the first violation row.

    For callers that want a load to stop rather than report: the check runs
    inside the same job as whatever consumes the result, via ``raise_error``.
    """
    message = F.concat(F.lit(f"{what} violated: "), F.to_json(F.struct(*violations.columns)))
    # A predicate, not a dropped column, so that column pruning cannot skip it.
    return violations.where(F.coalesce(F.raise_error(message).cast("boolean"), F.lit(True)))
