"""The ledger's sales reports.

Every report aggregates the line or order table by its own key before it
meets a dimension table, so the largest table is shuffled once as partial
aggregates (map-side combine absorbs hot products, sellers and customers),
and the joins that follow carry one row per product, order or employee.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.money import amount_rate, to_money
from ledgerline.operators.totals import order_sums

REVENUE_TYPE = "decimal(20,2)"


def product_sales(lines: DataFrame) -> DataFrame:
    """Per product: units (null when every quantity is null), exact revenue and last arrival."""
    return lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(amount_rate()).alias("amount"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def top_products(lines: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product names with the most units sold; same-named products merge."""
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    by_name = (
        per_product.join(products.select("product_id", "product_name"), "product_id")
        .groupBy("product_name")
        .agg(F.sum("units").cast("bigint").alias("units_sold"))
    )
    return by_name.orderBy(F.desc_nulls_last("units_sold"), F.asc_nulls_last("product_name")).limit(n)


def top_categories(lines: DataFrame, products: DataFrame, categories: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` categories with the most units sold; same-named categories stay apart."""
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    by_category = (
        per_product.join(products.select("product_id", "category_id").where(F.col("category_id").isNotNull()),
                         "product_id")
        .groupBy("category_id")
        .agg(F.sum("units").alias("units"))
        .join(categories.select("category_id", "category_name"), "category_id")
    )
    return (
        by_category.orderBy(F.desc_nulls_last("units"), F.asc("category_name"), F.asc("category_id"))
        .limit(n)
        .select("category_name", F.col("units").cast("bigint").alias("units_sold"))
    )


def seller_order_counts(orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Orders per (seller country, seller first name), exactly as stored."""
    per_employee = (
        orders.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_employee.join(employees.select("employee_id", "country", "first_name"), "employee_id")
        .groupBy("country", "first_name")
        .agg(F.sum("n").cast("bigint").alias("order_count"))
        .select("country", F.col("first_name").alias("seller_name"), "order_count")
    )


def top_sellers_with_ties(orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Each non-null country's leading sellers by order count, every tied leader kept.

    The counts are one row per (country, first name), bounded by the staff
    table, so the per-country window is cheap.
    """
    counts = seller_order_counts(orders, employees).where(F.col("country").isNotNull())
    best = F.max("order_count").over(Window.partitionBy("country"))
    return (
        counts.withColumn("_best", best)
        .where(F.col("order_count") == F.col("_best"))
        .select("country", "seller_name", "order_count")
        .orderBy("country", F.asc_nulls_last("seller_name"))
    )


def top_sellers_correlated(spark: SparkSession, orders: DataFrame, employees: DataFrame) -> DataFrame:
    """The same report phrased as a correlated subquery: each group against its country's maximum."""
    counts = seller_order_counts(orders, employees)
    return spark.sql(
        """
        SELECT c.country, c.seller_name, c.order_count
        FROM {counts} c
        WHERE c.country IS NOT NULL
          AND c.order_count = (SELECT max(m.order_count) FROM {counts} m WHERE m.country = c.country)
        ORDER BY c.country, c.seller_name
        """,
        counts=counts,
    )


def top_seller_single(orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Exactly one leading seller per country, the unknown country included; ties by name."""
    counts = seller_order_counts(orders, employees)
    w = Window.partitionBy("country").orderBy(F.desc("order_count"), F.asc_nulls_last("seller_name"))
    return (
        counts.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("country", "seller_name", "order_count")
        .orderBy(F.asc_nulls_first("country"))
    )


def order_details(orders: DataFrame, customers: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order line with sale time, the customer's contact person and product name."""
    orders_with_contact = orders.select("order_id", "customer_id", "sold_at").join(
        customers.select("customer_id", "contact_name"), "customer_id"
    )
    return (
        lines.select("order_id", "product_id")
        .join(orders_with_contact, "order_id")
        .join(products.select("product_id", "product_name"), "product_id")
        .select("order_id", "sold_at", "contact_name", "product_name")
    )


def _fold_text(values: pd.Series) -> pd.Series:
    def fold(v):
        if v is None:
            return None
        decomposed = unicodedata.normalize("NFKD", v.strip(" "))
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()

    return values.map(fold, na_action="ignore")


fold_text = F.pandas_udf(_fold_text, T.StringType())
fold_text.__doc__ = "Trim, decompose (NFKD), drop combining marks and lower-case; null stays null."


def seller_order_counts_ci(orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Orders per seller country and first name, ignoring case, accents and surrounding spaces.

    The exact counts are computed first; only their (country, name) groups,
    bounded by the staff table, pass through the Python text folding.
    """
    exact = seller_order_counts(orders, employees)
    return (
        exact.select(fold_text("country").alias("country"), fold_text("seller_name").alias("seller_name"),
                     "order_count")
        .groupBy("country", "seller_name")
        .agg(F.sum("order_count").cast("bigint").alias("order_count"))
    )


def oversold_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Products whose total ordered quantity exceeds the units in stock."""
    demand = lines.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("demand"))
    return (
        products.where(F.col("units_in_stock").isNotNull())
        .select("product_id", "product_name", "units_in_stock")
        .join(demand, "product_id")
        .where(F.col("demand") > F.col("units_in_stock"))
    )


def revenue_by_category(lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    per_product = product_sales(lines)
    return (
        per_product.join(products.select("product_id", "category_id").where(F.col("category_id").isNotNull()),
                         "product_id")
        .groupBy("category_id")
        .agg(F.sum("units").alias("units"), F.sum("amount").alias("amount"))
        .join(categories.select("category_id", "category_name"), "category_id")
        .select(
            "category_id",
            "category_name",
            F.col("units").cast("bigint").alias("units_sold"),
            to_money(F.col("amount"), REVENUE_TYPE).alias("revenue"),
        )
    )


def _per_order(lines: DataFrame) -> DataFrame:
    """Per order: exact amount and units of its lines (one row per order with lines)."""
    return lines.groupBy("order_id").agg(
        F.sum(amount_rate()).alias("amount"), F.sum("quantity").alias("units")
    )


def seller_revenue_by_country(orders: DataFrame, employees: DataFrame, lines: DataFrame) -> DataFrame:
    """Sellers, orders and revenue per seller country (null country is its own group)."""
    per_employee = (
        order_sums(lines)
        .join(orders.select("order_id", "employee_id").where(F.col("employee_id").isNotNull()), "order_id")
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("amount").alias("amount"))
    )
    return (
        per_employee.join(employees.select("employee_id", "country"), "employee_id")
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("n_sellers"),
            F.sum("n_orders").alias("n_orders"),
            F.sum("amount").alias("amount"),
        )
        .select(
            "country",
            F.col("n_sellers").cast("bigint"),
            F.col("n_orders").cast("bigint"),
            to_money(F.col("amount"), REVENUE_TYPE).alias("revenue"),
        )
    )


def country_sales_summary(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Buying customers, orders and revenue per customer country (null country is its own group)."""
    per_customer = (
        order_sums(lines)
        .join(orders.select("order_id", "customer_id").where(F.col("customer_id").isNotNull()), "order_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("amount").alias("amount"))
    )
    return (
        per_customer.join(customers.select("customer_id", "country"), "customer_id")
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.sum("n_orders").alias("n_orders"),
            F.sum("amount").alias("amount"),
        )
        .select(
            "country",
            F.col("n_customers").cast("bigint"),
            F.col("n_orders").cast("bigint"),
            to_money(F.col("amount"), REVENUE_TYPE).alias("revenue"),
        )
    )


def monthly_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, units and revenue per calendar month of sale; late lines count in their order's month."""
    return (
        _per_order(lines)
        .join(orders.where(F.col("sold_at").isNotNull()).select("order_id", "sold_at"), "order_id")
        .groupBy(F.trunc(F.to_date("sold_at"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("units").alias("units"), F.sum("amount").alias("amount"))
        .select(
            "month",
            F.col("n_orders").cast("bigint"),
            F.col("units").cast("bigint"),
            to_money(F.col("amount"), REVENUE_TYPE).alias("revenue"),
        )
    )


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return customers.join(orders.select("customer_id").distinct(), "customer_id", "left_anti").select(
        "customer_id", "company_name", "country"
    )


def products_never_sold(products: DataFrame, lines: DataFrame) -> DataFrame:
    return products.join(lines.select("product_id").distinct(), "product_id", "left_anti").select(
        "product_id", "product_name", "discontinued"
    )


def discontinued_product_sales(products: DataFrame, lines: DataFrame) -> DataFrame:
    return (
        products.where(F.col("discontinued"))
        .select("product_id", "product_name")
        .join(product_sales(lines), "product_id")
        .select(
            "product_id",
            "product_name",
            F.col("units").cast("bigint").alias("units_sold"),
            to_money(F.col("amount"), REVENUE_TYPE).alias("revenue"),
            "last_arrived_at",
        )
    )


def price_mismatch_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines charged at a price other than the catalogue price (compared as exact numbers)."""
    return (
        lines.where(F.col("unit_price").isNotNull())
        .select("order_id", "product_id", "arrived_at", "unit_price")
        .join(products.where(F.col("list_price").isNotNull()).select("product_id", "list_price"), "product_id")
        .where(F.col("unit_price") != F.col("list_price"))
        .select(
            "order_id",
            "product_id",
            "arrived_at",
            "unit_price",
            "list_price",
            (F.col("unit_price") - F.col("list_price")).cast("decimal(20,4)").alias("diff"),
        )
    )


# Oracles in DuckDB SQL over the stored tables, registered as views.

TOP_PRODUCTS_SQL = """
SELECT p.product_name, CAST(sum(l.quantity) AS BIGINT) AS units_sold
FROM order_lines l JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_name
ORDER BY units_sold DESC NULLS LAST, p.product_name ASC NULLS LAST
LIMIT 10
"""

TOP_CATEGORIES_SQL = """
SELECT category_name, units_sold FROM (
  SELECT c.category_id, c.category_name, CAST(sum(l.quantity) AS BIGINT) AS units_sold
  FROM order_lines l JOIN products p ON p.product_id = l.product_id
  JOIN categories c ON c.category_id = p.category_id
  GROUP BY c.category_id, c.category_name)
ORDER BY units_sold DESC NULLS LAST, category_name, category_id
LIMIT 5
"""

SELLER_ORDER_COUNTS_SQL = """
SELECT e.country, e.first_name AS seller_name, count(*) AS order_count
FROM sales_orders o JOIN employees e ON e.employee_id = o.employee_id
GROUP BY e.country, e.first_name
"""

TOP_SELLERS_WITH_TIES_SQL = """
WITH c AS (
  SELECT e.country, e.first_name AS seller_name, count(*) AS order_count
  FROM sales_orders o JOIN employees e ON e.employee_id = o.employee_id
  GROUP BY e.country, e.first_name),
m AS (SELECT country, max(order_count) AS best FROM c WHERE country IS NOT NULL GROUP BY country)
SELECT c.country, c.seller_name, c.order_count
FROM c JOIN m ON m.country = c.country AND m.best = c.order_count
ORDER BY c.country
"""

TOP_SELLER_SINGLE_SQL = """
WITH c AS (
  SELECT e.country, e.first_name AS seller_name, count(*) AS order_count
  FROM sales_orders o JOIN employees e ON e.employee_id = o.employee_id
  GROUP BY e.country, e.first_name),
r AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY order_count DESC, seller_name ASC NULLS LAST) AS rn
  FROM c)
SELECT country, seller_name, order_count FROM r WHERE rn = 1 ORDER BY country NULLS FIRST
"""

ORDER_DETAILS_SQL = """
SELECT o.order_id, o.sold_at, c.contact_name, p.product_name
FROM sales_orders o
JOIN customers c ON c.customer_id = o.customer_id
JOIN order_lines l ON l.order_id = o.order_id
JOIN products p ON p.product_id = l.product_id
"""

OVERSOLD_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.units_in_stock, CAST(sum(l.quantity) AS BIGINT) AS demand
FROM products p JOIN order_lines l ON l.product_id = p.product_id
WHERE p.units_in_stock IS NOT NULL
GROUP BY p.product_id, p.product_name, p.units_in_stock
HAVING sum(l.quantity) > p.units_in_stock
"""

REVENUE_BY_CATEGORY_SQL = """
SELECT c.category_id, c.category_name, CAST(sum(l.quantity) AS BIGINT) AS units_sold,
       CAST(round(sum(l.unit_price * l.quantity * (1 - l.discount)), 2) AS DECIMAL(20,2)) AS revenue
FROM order_lines l JOIN products p ON p.product_id = l.product_id
JOIN categories c ON c.category_id = p.category_id
GROUP BY c.category_id, c.category_name
"""

SELLER_REVENUE_BY_COUNTRY_SQL = """
SELECT e.country, count(DISTINCT e.employee_id) AS n_sellers, count(DISTINCT o.order_id) AS n_orders,
       CAST(round(sum(l.unit_price * l.quantity * (1 - l.discount)), 2) AS DECIMAL(20,2)) AS revenue
FROM sales_orders o JOIN employees e ON e.employee_id = o.employee_id
JOIN order_lines l ON l.order_id = o.order_id
GROUP BY e.country
"""

COUNTRY_SALES_SUMMARY_SQL = """
SELECT c.country, count(DISTINCT c.customer_id) AS n_customers, count(DISTINCT o.order_id) AS n_orders,
       CAST(round(sum(l.unit_price * l.quantity * (1 - l.discount)), 2) AS DECIMAL(20,2)) AS revenue
FROM sales_orders o JOIN customers c ON c.customer_id = o.customer_id
JOIN order_lines l ON l.order_id = o.order_id
GROUP BY c.country
"""

MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', o.sold_at) AS DATE) AS month, count(DISTINCT o.order_id) AS n_orders,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(round(sum(l.unit_price * l.quantity * (1 - l.discount)), 2) AS DECIMAL(20,2)) AS revenue
FROM sales_orders o JOIN order_lines l ON l.order_id = o.order_id
WHERE o.sold_at IS NOT NULL
GROUP BY 1
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, company_name, country FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.customer_id = c.customer_id)
"""

PRODUCTS_NEVER_SOLD_SQL = """
SELECT product_id, product_name, discontinued FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = p.product_id)
"""

DISCONTINUED_PRODUCT_SALES_SQL = """
SELECT p.product_id, p.product_name, CAST(sum(l.quantity) AS BIGINT) AS units_sold,
       CAST(round(sum(l.unit_price * l.quantity * (1 - l.discount)), 2) AS DECIMAL(20,2)) AS revenue,
       max(l.arrived_at) AS last_arrived_at
FROM products p JOIN order_lines l ON l.product_id = p.product_id
WHERE p.discontinued
GROUP BY p.product_id, p.product_name
"""

PRICE_MISMATCH_LINES_SQL = """
SELECT l.order_id, l.product_id, l.arrived_at, l.unit_price, p.list_price,
       CAST(l.unit_price - p.list_price AS DECIMAL(20,4)) AS diff
FROM order_lines l JOIN products p ON p.product_id = l.product_id
WHERE l.unit_price IS NOT NULL AND p.list_price IS NOT NULL AND l.unit_price <> p.list_price
"""


def late_lines_by_month(orders: DataFrame, lines: DataFrame, late_days: int = 30) -> DataFrame:
    """Per calendar month of sale: lines that reached the ledger more than ``late_days`` days after the
    sale, their units and revenue, and their share of the month's lines.

    Late lines change closed months; this tells how much each month moved after the fact.
    """
    sold = orders.where(F.col("sold_at").isNotNull()).select("order_id", "sold_at")
    late = F.col("arrived_at") > F.col("sold_at") + F.make_dt_interval(F.lit(late_days))
    per_line = lines.select("order_id", "arrived_at", "quantity", amount_rate().alias("amount")).join(sold, "order_id")
    return (
        per_line.groupBy(F.trunc(F.to_date("sold_at"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(late, F.lit(1))).alias("n_late"),
            F.sum(F.when(late, F.col("quantity"))).alias("late_units"),
            F.sum(F.when(late, F.col("amount"))).alias("late_amount"),
        )
        .select(
            "month",
            F.col("n_lines").cast("bigint"),
            F.col("n_late").cast("bigint"),
            F.col("late_units").cast("bigint"),
            to_money(F.col("late_amount"), REVENUE_TYPE).alias("late_revenue"),
            F.round(F.col("n_late") / F.col("n_lines"), 6).alias("late_share"),
        )
    )


LATE_LINES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', o.sold_at) AS DATE) AS month, count(*) AS n_lines,
       count(*) FILTER (WHERE l.arrived_at > o.sold_at + INTERVAL 30 DAY) AS n_late,
       CAST(sum(l.quantity) FILTER (WHERE l.arrived_at > o.sold_at + INTERVAL 30 DAY) AS BIGINT) AS late_units,
       CAST(round(sum(l.unit_price * l.quantity * (1 - l.discount))
                  FILTER (WHERE l.arrived_at > o.sold_at + INTERVAL 30 DAY), 2) AS DECIMAL(20,2)) AS late_revenue,
       round(count(*) FILTER (WHERE l.arrived_at > o.sold_at + INTERVAL 30 DAY) / count(*), 6) AS late_share
FROM order_lines l JOIN sales_orders o ON o.order_id = l.order_id
WHERE o.sold_at IS NOT NULL
GROUP BY 1
"""


def returning_customers_by_month(orders: DataFrame) -> DataFrame:
    """Per month of sale, customers who ordered for the first time and customers who had ordered before.

    Orders shrink to one row per customer and month before anything is
    compared, so a customer with many orders weighs no more than others.
    Orders without a customer or sale time count nowhere.
    """
    active = (
        orders.where(F.col("customer_id").isNotNull() & F.col("sold_at").isNotNull())
        .select("customer_id", F.trunc("sold_at", "month").alias("month")).distinct()
        .withColumn("_first", F.min("month").over(Window.partitionBy("customer_id")))
    )
    return active.groupBy("month").agg(
        F.count_if(F.col("month") == F.col("_first")).alias("new_customers"),
        F.count_if(F.col("month") > F.col("_first")).alias("returning_customers"),
    )


def products_bought_together(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each pair of products that share an order, with the orders of both and of each, and their lift.

    Lift is how much more often the two meet than if orders mixed products by chance.
    """
    baskets = lines.select("order_id", "product_id").distinct().join(products.select("product_id"), "product_id", "left_semi")
    n_orders = baskets.select(F.count_distinct("order_id")).scalar()
    each = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    a = baskets.select("order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
    return (
        pairs.join(each.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_orders_a")), "product_a")
        .join(each.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_orders_b")), "product_b")
        .select("product_a", "product_b", "n_orders", "n_orders_a", "n_orders_b",
                (F.col("n_orders") * n_orders / (F.col("n_orders_a").cast("double") * F.col("n_orders_b"))).alias("lift"))
    )


def repaired_customer_codes(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``orders`` with codes that miss their customer only by case, accents or outer spaces put right.

    Adds ``original_id`` and ``status``: valid, repaired, ambiguous (several
    customers are alike), unknown, or missing. Only distinct codes that match no
    customer exactly are folded and compared.
    """
    known = customers.select("customer_id").distinct()
    alike = known.groupBy(fold_text("customer_id").alias("_folded")).agg(F.count(F.lit(1)).alias("_n"), F.min("customer_id").alias("_code"))
    strays = orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct().join(known, "customer_id", "left_anti")
    verdicts = strays.withColumn("_folded", fold_text("customer_id")).join(alike, "_folded", "left").select(
        F.col("customer_id").alias("_stray"), F.when(F.col("_n") == 1, F.col("_code")).alias("_code"),
        F.when(F.col("_n") == 1, "repaired").when(F.col("_n") > 1, "ambiguous").otherwise("unknown").alias("_status"))
    return (
        orders.join(verdicts, F.col("customer_id") == F.col("_stray"), "left")
        .withColumn("original_id", F.col("customer_id"))
        .withColumn("customer_id", F.coalesce("_code", "customer_id"))
        .withColumn("status", F.when(F.col("original_id").isNull(), "missing").otherwise(F.coalesce("_status", F.lit("valid"))))
        .drop("_stray", "_code", "_status")
    )


def customer_order_span(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer's first and latest sale time and number of orders, for churn follow-up.

    Orders are counted per customer before meeting the customer table, so a
    customer with a third of all orders is one partial count per task. A
    customer without orders keeps null times and zero orders; orders without
    a sale time count but do not move the times.
    """
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("sold_at").alias("first_order_at"),
            F.max("sold_at").alias("last_order_at"),
            F.count(F.lit(1)).alias("n_orders"),
        )
    )
    return customers.select("customer_id", "company_name", "country").join(per_customer, "customer_id", "left").select(
        "customer_id",
        "company_name",
        "country",
        "first_order_at",
        "last_order_at",
        F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint").alias("n_orders"),
    )


CUSTOMER_ORDER_SPAN_SQL = """
SELECT c.customer_id, c.company_name, c.country,
       min(o.sold_at) AS first_order_at, max(o.sold_at) AS last_order_at,
       CAST(count(o.order_id) AS BIGINT) AS n_orders
FROM customers c LEFT JOIN sales_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.company_name, c.country
"""


def seller_yearly_sales(orders: DataFrame, lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Orders, units and discounted revenue per seller and calendar year of sale, to follow each seller's trend.

    Every order with a seller and a sale time counts, with its lines' units
    and revenue (zero without lines). Lines are summed per order first, so
    the line table meets the orders as one row per order; a seller unknown to
    the staff table keeps null names.
    """
    sold = orders.where(F.col("employee_id").isNotNull() & F.col("sold_at").isNotNull()).select(
        "order_id", "employee_id", F.year("sold_at").alias("year"))
    per_seller_year = (
        sold.join(_per_order(lines), "order_id", "left")
        .groupBy("employee_id", "year")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("units").alias("units"), F.sum("amount").alias("amount"))
    )
    return per_seller_year.join(employees.select("employee_id", "first_name", "last_name"), "employee_id", "left").select(
        "employee_id",
        "first_name",
        "last_name",
        F.col("year").cast("int"),
        F.col("n_orders").cast("bigint"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(to_money(F.col("amount"), REVENUE_TYPE), F.lit(0).cast(REVENUE_TYPE)).alias("revenue"),
    )


SELLER_YEARLY_SALES_SQL = """
WITH per_order AS (
  SELECT order_id, sum(quantity) AS units, sum(unit_price * quantity * (1 - discount)) AS amount
  FROM order_lines GROUP BY order_id)
SELECT o.employee_id, e.first_name, e.last_name, CAST(year(o.sold_at) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS n_orders,
       CAST(coalesce(sum(p.units), 0) AS BIGINT) AS units,
       CAST(coalesce(round(sum(p.amount), 2), 0) AS DECIMAL(20,2)) AS revenue
FROM sales_orders o
LEFT JOIN per_order p ON p.order_id = o.order_id
LEFT JOIN employees e ON e.employee_id = o.employee_id
WHERE o.employee_id IS NOT NULL AND o.sold_at IS NOT NULL
GROUP BY o.employee_id, e.first_name, e.last_name, year(o.sold_at)
"""


def category_monthly_revenue(lines: DataFrame, orders: DataFrame, products: DataFrame,
                             categories: DataFrame) -> DataFrame:
    """Units and discounted revenue per category and calendar month of sale, to see seasonal demand.

    Lines take their month from their order, then are summed per (product,
    month) before they meet the catalogue, so the category joins carry one
    row per product and month. Lines of orders without a sale time or of
    products without a known category drop out; same-named categories stay
    apart.
    """
    months = orders.where(F.col("sold_at").isNotNull()).select(
        "order_id", F.trunc(F.to_date("sold_at"), "month").alias("month"))
    per_product_month = (
        lines.select("order_id", "product_id", "quantity", amount_rate().alias("amount"))
        .join(months, "order_id")
        .groupBy("product_id", "month")
        .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("amount"))
    )
    return (
        per_product_month.join(
            products.select("product_id", "category_id").where(F.col("category_id").isNotNull()), "product_id")
        .groupBy("category_id", "month")
        .agg(F.sum("units").alias("units"), F.sum("amount").alias("amount"))
        .join(categories.select("category_id", "category_name"), "category_id")
        .select(
            "category_id",
            "category_name",
            "month",
            F.col("units").cast("bigint").alias("units_sold"),
            to_money(F.col("amount"), REVENUE_TYPE).alias("revenue"),
        )
    )


CATEGORY_MONTHLY_REVENUE_SQL = """
SELECT c.category_id, c.category_name, CAST(date_trunc('month', o.sold_at) AS DATE) AS month,
       CAST(sum(l.quantity) AS BIGINT) AS units_sold,
       CAST(round(sum(l.unit_price * l.quantity * (1 - l.discount)), 2) AS DECIMAL(20,2)) AS revenue
FROM order_lines l JOIN sales_orders o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
JOIN categories c ON c.category_id = p.category_id
WHERE o.sold_at IS NOT NULL
GROUP BY c.category_id, c.category_name, date_trunc('month', o.sold_at)
"""

RETURNING_CUSTOMERS_BY_MONTH_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', sold_at) AS DATE) AS month FROM sales_orders
           WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL),
f AS (SELECT customer_id, min(month) AS first_month FROM a GROUP BY customer_id)
SELECT month, count(*) FILTER (month = first_month) AS new_customers, count(*) FILTER (month > first_month) AS returning_customers
FROM a JOIN f USING (customer_id) GROUP BY month
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IN (SELECT product_id FROM products)),
e AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT p.a, p.b, p.n, ea.n, eb.n, p.n * (SELECT count(DISTINCT order_id) FROM b) / (CAST(ea.n AS DOUBLE) * eb.n)
FROM p JOIN e ea ON ea.product_id = p.a JOIN e eb ON eb.product_id = p.b
"""
