"""Combinations of customer, product, seller and month that hold a notable share of sales.

A combination can only be common if it is still common with one of its values left
open. The search therefore starts from single values and only ever refines common
combinations, instead of grouping by every set of attributes.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import amount_rate, to_money
from ledgerline.session import materialize

ATTRIBUTES = ["customer_id", "customer_country", "product_id", "category_id", "employee_id", "month"]
#: A combination is a bit mask of its fixed attributes and their values.
BITS = {name: 1 << i for i, name in enumerate(ATTRIBUTES)}
LEAST_SHARE = Decimal("0.002")


def _fixed(name: str) -> Column:
    return F.col("mask").bitwiseAND(F.lit(BITS[name])) != 0


def _combinations(rows: DataFrame, least: int) -> DataFrame:
    """The sums of every combination in ``rows`` (one row per line group and ``mask``) with ``least`` lines or more."""
    open_values = rows.withColumns({name: F.when(_fixed(name), F.col(name)) for name in ATTRIBUTES})
    sums = [F.sum(c).alias(c) for c in ("n_lines", "units", "amount")]
    return open_values.groupBy("mask", *ATTRIBUTES).agg(*sums).where(F.col("n_lines") >= least)


def _refined(rows: DataFrame) -> DataFrame:
    """Fix one more attribute, later in order than all fixed ones, so that each combination is reached one way only."""
    bits = F.array(*[F.lit(b) for b in BITS.values()])
    more = F.filter(bits, lambda b: (b > F.col("mask")) & (F.col("common").bitwiseAND(b) != 0))
    return rows.withColumn("bit", F.explode(more)).withColumn("mask", F.col("mask").bitwiseOR(F.col("bit"))).drop("bit")


def _within(rows: DataFrame, common: DataFrame) -> DataFrame:
    """The ``rows`` whose combination is one of ``common``."""
    found = common.select(F.col("mask").alias("_mask"), *[F.col(a).alias(f"_{a}") for a in ATTRIBUTES])
    same = F.col("mask") == F.col("_mask")
    for name in ATTRIBUTES:
        same &= F.when(_fixed(name), F.col(name)).eqNullSafe(F.col(f"_{name}"))
    return rows.join(F.broadcast(found), same, "left_semi")


def sales_hotspots(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame,
                   least_share: Decimal = LEAST_SHARE) -> DataFrame:
    """Every combination of attribute values that at least ``least_share`` of the lines with a known order have.

    Returns ``attributes`` (names of the fixed ones), their values (null where
    open; null is also a value), ``n_lines``, ``units`` and ``revenue``. At most
    1 / ``least_share`` combinations of the same attributes can be common, which
    bounds all that is broadcast. Without lines there is no combination.
    """
    attributed = materialize(
        lines.join(orders.select("order_id", "customer_id", "employee_id", "sold_at"), "order_id")
        .join(customers.select("customer_id", F.col("country").alias("customer_country")), "customer_id", "left")
        .join(products.select("product_id", "category_id"), "product_id", "left")
        .select(*ATTRIBUTES[:-1], F.trunc("sold_at", "month").alias("month"), F.lit(1).cast("long").alias("n_lines"),
                F.coalesce(F.col("quantity").cast("long"), F.lit(0)).alias("units"),
                F.coalesce(amount_rate(), F.lit(0)).alias("amount")), "attributed_lines")
    least = max(1, int((least_share * attributed.count()).to_integral_value(ROUND_CEILING)))

    every = F.explode(F.array(F.lit(0), *[F.lit(b) for b in BITS.values()]))
    levels = [materialize(_combinations(attributed.withColumn("mask", every), least), "hotspots")]

    # Lines that differ only in values too rare for any combination become one row.
    rows, common = attributed, F.lit(0)
    for name, bit in BITS.items():
        values = levels[0].where(F.col("mask") == bit).select(F.col(name).alias(f"_{name}"), F.lit(bit).alias(f"_{name}_bit"))
        rows = rows.join(F.broadcast(values), F.col(name).eqNullSafe(F.col(f"_{name}")), "left")
        common = common.bitwiseOR(F.coalesce(F.col(f"_{name}_bit"), F.lit(0)))
    values = [F.when(F.col(f"_{name}_bit").isNotNull(), F.col(name)).alias(name) for name in ATTRIBUTES]
    rows = materialize(
        rows.select(common.alias("common"), *values, "n_lines", "units", "amount").groupBy("common", *ATTRIBUTES)
        .agg(*[F.sum(c).alias(c) for c in ("n_lines", "units", "amount")]), "hotspot_lines")

    rows = _refined(rows.withColumn("mask", F.lit(0)))
    for _ in ATTRIBUTES[1:]:
        rows = _refined(_within(rows, levels[-1]))
        levels.append(materialize(_combinations(rows, least), "hotspots"))
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    names = F.concat_ws(",", *[F.when(_fixed(name), F.lit(name)) for name in ATTRIBUTES])
    return found.select(names.alias("attributes"), *ATTRIBUTES, "n_lines", "units",
                        to_money(F.col("amount"), "decimal(20,2)").alias("revenue"))


SALES_HOTSPOTS_SQL = """
WITH attributed AS (
  SELECT o.customer_id, c.country AS customer_country, l.product_id, p.category_id, o.employee_id,
         CAST(date_trunc('month', o.sold_at) AS DATE) AS month, l.quantity,
         l.unit_price * l.quantity * (1 - l.discount) AS amount
  FROM order_lines l JOIN sales_orders o ON o.order_id = l.order_id
  LEFT JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN products p ON p.product_id = l.product_id)
SELECT concat_ws(',', CASE WHEN grouping(customer_id) = 0 THEN 'customer_id' END,
                 CASE WHEN grouping(customer_country) = 0 THEN 'customer_country' END,
                 CASE WHEN grouping(product_id) = 0 THEN 'product_id' END,
                 CASE WHEN grouping(category_id) = 0 THEN 'category_id' END,
                 CASE WHEN grouping(employee_id) = 0 THEN 'employee_id' END,
                 CASE WHEN grouping(month) = 0 THEN 'month' END) AS attributes,
       customer_id, customer_country, product_id, category_id, employee_id, month, count(*) AS n_lines,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(round(coalesce(sum(amount), 0), 2) AS DECIMAL(20,2)) AS revenue
FROM attributed
GROUP BY CUBE (customer_id, customer_country, product_id, category_id, employee_id, month)
HAVING count(*) > 0 AND count(*) * 1000 >= 2 * (SELECT count(*) FROM attributed)
"""
