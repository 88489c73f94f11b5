"""Which delivered order lines a constrained ledger would hold.

A constrained ledger inserts lines one at a time in arrival order and refuses
a line that breaks a rule. Only the key rule depends on earlier inserts, and a
refused line does not use up its key, so the held lines are exactly: the
valid lines, keeping per (order_id, product_id) the first in arrival order.
That is a filter plus one grouped minimum, with no sequential pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.schema import LEDGER
from ledgerline.session import materialize

LINE_COLUMNS = LEDGER["order_lines"].column_names

# Rules a line can break, in the order they are reported.
LINE_RULES = ("not_null", "check", "foreign_key", "duplicate_key")

def _not_null():
    return (
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull() & F.col("unit_price").isNotNull()
        & F.col("quantity").isNotNull() & F.col("discount").isNotNull()
    )


def _passes_value_checks():
    return (F.col("unit_price") >= 0) & (F.col("quantity") > 0) & (F.col("discount") >= 0) & (F.col("discount") <= 1)


def judge_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """``lines`` with ``rule``: the first of not_null, check, foreign_key each line breaks, else null.

    The key rule is left to :func:`first_valid_lines`, since it depends on
    which lines were accepted before.
    """
    order_ids = orders.select(F.col("order_id").alias("_o")).distinct().withColumn("_has_order", F.lit(True))
    product_ids = products.select(F.col("product_id").alias("_p")).distinct().withColumn("_has_product", F.lit(True))
    joined = (
        lines.join(order_ids, F.col("order_id") == F.col("_o"), "left")
        .join(product_ids, F.col("product_id") == F.col("_p"), "left")
    )
    rule = (
        F.when(~_not_null(), F.lit("not_null"))
        .when(~_passes_value_checks(), F.lit("check"))
        .when(F.col("_has_order").isNull() | F.col("_has_product").isNull(), F.lit("foreign_key"))
    )
    return joined.select(*lines.columns, rule.alias("rule"))


PAIR = ["order_id", "product_id"]
#: What tells a pair's lines apart, in the order that decides which came first.
VERSION = ["arrived_at", "unit_price", "quantity", "discount"]

# Rows of a repeated version are generated in pieces of at most this many.
REPEAT_PIECE = 1_000_000


def repeat_rows(df: DataFrame, count: str, piece: int = REPEAT_PIECE) -> DataFrame:
    """Each row of ``df`` repeated ``count`` times (none when it is zero or less), without ``count``.

    Collapsing exact copies to (version, count) keeps the work per version
    constant, but one version may stand for a third of all rows. A count up
    to ``piece`` expands in place; a larger one is cut into pieces of at most
    ``piece`` rows, which are spread over tasks by hash before they expand,
    so no row holds, and no task emits, more than one piece.
    """
    cols = [c for c in df.columns if c != count]
    n = F.col(count).cast("long")
    small = df.where((n > 0) & (n <= piece)).select(
        *cols, F.explode(F.array_repeat(F.lit(0), n.cast("int"))).alias("_r")).drop("_r")
    pieces = df.where(n > piece).select(
        *cols, n.alias("_n"), F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / piece).cast("long"))).alias("_p"))
    size = F.least(F.lit(piece).cast("long"), F.col("_n") - F.col("_p") * piece).cast("int")
    large = pieces.repartition("_p", *cols).select(
        *cols, F.explode(F.array_repeat(F.lit(0), size)).alias("_r")).drop("_r")
    return small.unionByName(large)


def pairs_taken_before(taken_pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The distinct earlier accepted (order_id, product_id) pairs that ``lines`` mention, flagged ``_taken``.

    The earlier pairs grow with every batch while a batch is small, so the
    history is filtered by a semi-join with the batch's own pairs before
    anything is shuffled. The planner broadcasts the batch side when its
    size, known from its files, is under the broadcast threshold (AQE checks
    again at run time), and falls back to a shuffled semi-join above it.
    """
    probe = lines.select(*PAIR).where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).distinct()
    return taken_pairs.select(*PAIR).join(probe, PAIR, "left_semi").distinct().withColumn("_taken", F.lit(True))


def arrival_key(prefix: str = "") -> list:
    """Sort key of a line's arrival, the tie-breakers included (nulls first)."""
    return [F.col(prefix + c) for c in ("arrived_at", "order_id", "product_id", "unit_price", "quantity", "discount")]


def first_valid_lines(valid: DataFrame) -> DataFrame:
    """Per (order_id, product_id), the first line in arrival order; exact copies collapse.

    ``min`` over a struct of the arrival key aggregates partially on the map
    side, so a pair delivered many times costs one row per task in the shuffle.
    """
    first = F.min(F.struct(*VERSION))
    return valid.groupBy("order_id", "product_id").agg(first.alias("_w")).select(
        "order_id", "product_id", "_w.unit_price", "_w.quantity", "_w.discount", "_w.arrived_at"
    )


def accept_lines(lines: DataFrame, orders: DataFrame, products: DataFrame,
                 taken_pairs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split delivered lines into (accepted, quarantined-with-rule).

    Accepted: the rows of :func:`lines_accepted_first`. Quarantined: every other
    input row with the first rule it breaks; the surplus copies of an accepted
    row are quarantined as ``duplicate_key``, so accepted plus quarantined equal
    the input, multiplicities included. ``taken_pairs`` lists (order_id,
    product_id) pairs accepted before these lines, which are then duplicates.
    The judged lines are written once, since both results read them, and so is
    one row per pair. It tells what a pair has in surplus unless more than two
    lines in different versions compete for it; only such lines are read again.
    """
    judged = judge_lines(lines, orders, products)
    if taken_pairs is not None:
        taken = pairs_taken_before(taken_pairs, lines)
        judged = judged.join(taken, PAIR, "left").select(
            *lines.columns,
            F.when(F.col("rule").isNull() & F.col("_taken"), F.lit("duplicate_key")).otherwise(F.col("rule"))
            .alias("rule"),
        )
    judged = materialize(judged, "judged_lines")
    valid = judged.where(F.col("rule").isNull()).select(*LINE_COLUMNS)
    version = F.struct(*VERSION)
    pairs = valid.groupBy(*PAIR).agg(F.min(version).alias("_first"), F.max(version).alias("_last"), F.count("*").alias("_n"))
    pairs = materialize(pairs.withColumn("_last", F.when(F.col("_last") != F.col("_first"), F.col("_last"))), "judged_pairs")
    accepted = pairs.select(*PAIR, "_first.*").select(*LINE_COLUMNS)
    told = F.col("_last").isNull() | (F.col("_n") == 2)
    copies = pairs.where(told & (F.col("_n") > 1)).select(*PAIR, F.coalesce("_last", "_first").alias("_v"), (F.col("_n") - 1).alias("_k"))
    # Written by themselves, so that their size is known before lines are read for them.
    contested = materialize(pairs.where(~told).select(*PAIR, "_first"), "contested_pairs")
    versions = valid.join(contested, PAIR).groupBy(*PAIR, "_first", version.alias("_v")).agg(F.count("*").alias("_n"))
    # The accepted version gives up one copy.
    left = versions.select(*PAIR, "_v", (F.col("_n") - (F.col("_v") == F.col("_first")).cast("int")).alias("_k"))
    surplus = repeat_rows(copies.unionByName(left).select(*PAIR, "_v.*", "_k").select(*LINE_COLUMNS, "_k"), "_k").withColumn(
        "rule", F.lit("duplicate_key"))
    quarantined = judged.where(F.col("rule").isNotNull()).unionByName(surplus)
    return accepted, quarantined


def lines_accepted_first(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The lines a constrained ledger holds after inserting every delivered line in arrival order."""
    return first_valid_lines(judge_lines(lines, orders, products).where(F.col("rule").isNull()))


LINES_ACCEPTED_FIRST_SQL = """
WITH v AS (
  SELECT l.* FROM order_lines l
  WHERE l.order_id IS NOT NULL AND l.product_id IS NOT NULL AND l.unit_price IS NOT NULL
    AND l.quantity IS NOT NULL AND l.discount IS NOT NULL
    AND l.unit_price >= 0 AND l.quantity > 0 AND l.discount >= 0 AND l.discount <= 1
    AND l.order_id IN (SELECT order_id FROM sales_orders)
    AND l.product_id IN (SELECT product_id FROM products)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id
                               ORDER BY arrived_at, unit_price, quantity, discount) AS rn
  FROM v)
SELECT order_id, product_id, unit_price, quantity, discount, arrived_at FROM r WHERE rn = 1
"""

TOP_PRODUCTS_CLEAN_SQL = f"""
WITH clean AS ({LINES_ACCEPTED_FIRST_SQL})
SELECT p.product_name, CAST(sum(l.quantity) AS BIGINT) AS units_sold
FROM clean l JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_name
ORDER BY units_sold DESC NULLS LAST, p.product_name ASC NULLS LAST
LIMIT 10
"""

ORDER_TOTALS_CLEAN_SQL = f"""
WITH clean AS ({LINES_ACCEPTED_FIRST_SQL}),
t AS (
  SELECT order_id, CAST(round(sum(unit_price * quantity * (1 - discount)), 2) AS DECIMAL(10,2)) AS total
  FROM clean GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.employee_id, o.sold_at, o.freight,
       CAST(CASE WHEN t.order_id IS NULL THEN 0 ELSE coalesce(t.total, 0) END AS DECIMAL(10,2)) AS total_price
FROM sales_orders o LEFT JOIN t ON t.order_id = o.order_id
"""
