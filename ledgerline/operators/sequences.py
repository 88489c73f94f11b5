"""In which order customers take up products: frequent sequences, grown product by product.

A customer takes up a product once, so a sequence fits a customer in one way at
most, and its last product's time is all that is needed to prolong it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize

LEAST_SHARE = Decimal("0.1")
#: About so many order lines are joined and grouped in one task.
LINES_PER_TASK = 500_000


def dated_purchases(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Who bought which catalogue product when, one row per order line: ``customer_id``, ``product_id``, ``sold_at``.

    Tasks are sized by lines, not by bytes: lines are so narrow that a partition
    of the usual size holds many millions, and grouping them takes far more
    memory than their bytes. All rows of a customer and product are in one task.
    """
    tasks = lines.count() // LINES_PER_TASK + 1
    dated = orders.where("customer_id is not null and sold_at is not null").select("order_id", "customer_id", "sold_at")
    return (
        lines.select("order_id", "product_id").join(products.select("product_id"), "product_id", "left_semi")
        .repartition(tasks, "order_id").join(dated.repartition(tasks, "order_id"), "order_id")
        .select("customer_id", "product_id", "sold_at").repartition(tasks, "customer_id", "product_id")
    )


def first_purchases(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """When each customer first bought each catalogue product: ``customer_id``, ``product_id``, ``taken_at``."""
    purchases = dated_purchases(orders, lines, products)
    return purchases.groupBy("customer_id", "product_id").agg(F.min("sold_at").alias("taken_at"))


def purchase_sequences(purchases: DataFrame, least_share: Decimal = LEAST_SHARE) -> DataFrame:
    """Every list of two or more products that at least ``least_share`` of the customers took up in that order.

    ``purchases`` is what :func:`first_purchases` returns. The result has
    ``products``, ``n_customers`` who follow the list and ``n_before`` who follow
    it without its last product. A list is prolonged only by products that
    often follow its last one, as each part of a frequent list is frequent too.
    Products taken up at the same moment don't follow each other.
    """
    purchases = materialize(purchases, "first_purchases")
    customers = purchases.agg(F.count_distinct("customer_id")).first()[0]
    often = F.col("n_customers") >= F.lit(least_share * customers)

    singles = purchases.groupBy("product_id").agg(F.count("*").alias("n_customers")).where(often)
    counted = materialize(singles.select(F.array("product_id").alias("products"), "n_customers"), "sequences")
    taken = purchases.join(singles.select("product_id"), "product_id", "left_semi")
    later = taken.select("customer_id", F.col("product_id").alias("next_id"), F.col("taken_at").alias("next_at"))
    followed = taken.join(later, "customer_id").where("next_at > taken_at")
    pairs = followed.groupBy("product_id", "next_id").agg(F.count("*").alias("n_customers")).where(often)
    steps = materialize(followed.join(pairs.select("product_id", "next_id"), ["product_id", "next_id"], "left_semi")
                        .select("customer_id", "product_id", "next_id"), "sequence_steps")

    found, held = [], steps.select("customer_id", F.array("product_id", "next_id").alias("products"))
    while True:
        before = counted.select(F.col("products").alias("_start"), F.col("n_customers").alias("n_before"))
        frequent = held.groupBy("products").agg(F.count("*").alias("n_customers")).where(often)
        counted = materialize(
            frequent.join(before, F.slice("products", F.lit(1), F.size("products") - 1) == F.col("_start"))
            .select("products", "n_customers", "n_before"), "sequences")
        found.append(counted)
        if counted.isEmpty():
            break
        held = materialize(
            held.join(counted.select("products"), "products", "left_semi")
            .withColumn("product_id", F.element_at("products", -1)).join(steps, ["customer_id", "product_id"])
            .select("customer_id", F.concat("products", F.array("next_id")).alias("products")), "sequences_held")
    result = found[0]
    for longer in found[1:]:
        result = result.unionByName(longer)
    return result
