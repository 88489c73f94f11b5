"""Stock admission: accept or reject order lines against remaining stock in arrival order.

A stock-checked ledger inserting lines one at a time accepts a line when its
product exists, its quantity is positive, its (order, product) pair is not
yet accepted, and the remaining stock covers it. Acceptance is a sequential
fold per product (stock 10 with requests 6, 7, 3 accepts, rejects, accepts),
so no running-sum window can decide it. The work is split so that the fold
sees as little as possible:

* Lines of unknown products, lines without a positive quantity and lines of
  products with null stock (unlimited) are decided with plain DataFrame
  operations; for null stock only the key rule applies, a grouped minimum.
* Lines of stocked products are hash-partitioned by product and sorted by
  arrival inside each partition; ``mapInPandas`` streams through the sorted
  partition, so no product's lines are ever held at once. The fold runs in
  phases: at remaining stock r, every line with quantity above r is rejected
  for good (stock never grows), and the longest prefix of the others whose
  running sum fits r is accepted in one vectorised ``cumsum``. The line that
  overflows is rejected and the next phase starts after it. Phases are few
  (r falls at every one), never one per line.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.admission import first_valid_lines, pairs_taken_before, repeat_rows
from ledgerline.session import materialize

DECISION_SCHEMA = (
    "order_id long, product_id long, arrived_at timestamp_ntz, quantity smallint, accepted boolean, stock_after long"
)
ARRIVAL = ["arrived_at", "order_id", "unit_price", "quantity", "discount"]


def fold_run(q: np.ndarray, orders: np.ndarray, eligible: np.ndarray, remaining: int,
             taken: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
    """Fold one product's lines (already in arrival order) from ``remaining`` stock.

    Returns (accepted flags, remaining stock, accepted order ids). Each phase
    rejects for good every line above the remaining stock, accepts in one
    ``cumsum`` the longest prefix of the rest that fits, and restarts after
    the line that overflows.
    """
    n = q.size
    accepted = np.zeros(n, dtype=bool)
    start = 0
    while start < n and remaining > 0:
        idx = np.nonzero(eligible[start:] & (q[start:] <= remaining))[0] + start
        if taken.size and idx.size:
            idx = idx[~np.isin(orders[idx], taken)]
        if idx.size == 0:
            break
        first = np.zeros(idx.size, dtype=bool)
        first[np.unique(orders[idx], return_index=True)[1]] = True
        running = np.cumsum(np.where(first, q[idx], 0))
        over = np.nonzero(running > remaining)[0]
        cut = over[0] if over.size else idx.size
        take = idx[:cut][first[:cut]]
        accepted[take] = True
        taken = np.concatenate([taken, orders[take]])
        remaining -= int(running[cut - 1]) if cut > 0 else 0
        if not over.size:
            break
        start = idx[cut] + 1
    return accepted, remaining, taken


FOLD_SCHEMA = (
    "order_id long, product_id long, arrived_at timestamp_ntz, unit_price double, quantity smallint, "
    "discount double, _stock long, accepted boolean, stock_after long"
)

# Lines per task when the remaining stock after each line is summed up; products with more lines take that path.
ROWS_PER_TASK = 4_000_000


def fold_sorted_partition(batches):
    """Fold a partition sorted by (product_id, arrival), batch by batch.

    Products are contiguous, so only the product that straddles two Arrow
    batches carries state (its remaining stock and accepted order ids) into
    the next batch; memory stays at one batch however many lines a product has.
    """
    current, remaining, taken = None, 0, np.empty(0, dtype=np.int64)
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        pids = pdf["product_id"].to_numpy()
        q = pdf["quantity"].fillna(0).astype("int64").to_numpy()
        orders = pdf["order_id"].to_numpy(dtype=np.int64)
        eligible = pdf["_eligible"].to_numpy(dtype=bool) & (q > 0)
        opening = pdf["_stock"].to_numpy(dtype=np.int64)
        accepted, after = np.zeros(n, dtype=bool), np.empty(n, dtype=np.int64)
        starts = np.flatnonzero(np.r_[True, pids[1:] != pids[:-1]])
        ends = np.r_[starts[1:], n]
        for s, e in zip(starts, ends):
            if pids[s] != current:
                current, remaining, taken = pids[s], int(opening[s]), np.empty(0, dtype=np.int64)
            before = remaining
            accepted[s:e], remaining, taken = fold_run(q[s:e], orders[s:e], eligible[s:e], remaining, taken)
            after[s:e] = before - np.cumsum(np.where(accepted[s:e], q[s:e], 0))
        yield pd.DataFrame({
            "order_id": pdf["order_id"], "product_id": pdf["product_id"], "arrived_at": pdf["arrived_at"],
            "unit_price": pdf["unit_price"], "quantity": pdf["quantity"], "discount": pdf["discount"],
            "_stock": pdf["_stock"], "accepted": accepted, "stock_after": after,
        })


def _cutoffs(stocked: DataFrame) -> DataFrame:
    """Per product and quantity, ``_until``: the last second in which such a line could still be accepted.

    With opening stock S, lines of quantity q are accepted only while the
    remaining stock is at least q, and each lowers it by q, so the accepted
    ones are a prefix of the product's q-lines of at most floor(S/q) lines,
    not counting lines skipped because their key was already accepted: at
    most as many as there are q-lines that repeat a key, exact re-deliveries
    included. The prefix's end is found with hourly counts
    and a running total over the (small) per-hour table; only the hour that
    holds it is counted again per second. Where all lines fit there is no row.
    """
    group = ["product_id", "quantity"]
    cand = stocked.where(F.col("_eligible") & (F.col("quantity") <= F.col("_stock"))).withColumn(
        "_hour", F.date_trunc("hour", "_second"))
    # A key's first line is no repeat. Where its lines differ in quantity all count as repeats: telling the
    # first one's quantity would need every line sorted, and the limit may be too high but never too low.
    firsts = (
        cand.groupBy("order_id", "product_id").agg(F.min("quantity").alias("quantity"), F.max("quantity").alias("_most"))
        .where(F.col("quantity") == F.col("_most")).groupBy(*group).agg(F.count(F.lit(1)).alias("_firsts"))
    )
    hourly = cand.groupBy(*group, "_hour").agg(F.count(F.lit(1)).alias("_n"), F.first("_stock").alias("_s"))
    same = Window.partitionBy(*group)
    before = F.sum("_n").over(same.orderBy("_hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    repeats = F.col("_all") - F.coalesce(F.col("_firsts"), F.lit(0))
    cut = (
        hourly.withColumn("_all", F.sum("_n").over(same)).withColumn("_before", before).join(firsts, group, "left")
        .withColumn("_left", F.floor(F.col("_s") / F.col("quantity")) + repeats - F.col("_before"))
        .where((F.col("_left") > 0) & (F.col("_left") <= F.col("_n")))
        .select(*group, "_hour", "_left")
    )
    per_second = cand.join(cut, [*group, "_hour"]).groupBy(*group, "_second").agg(
        F.count(F.lit(1)).alias("_k"), F.first("_left").alias("_left"))
    earlier = F.sum("_k").over(
        same.orderBy("_second").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_k")
    return (
        per_second.withColumn("_earlier", earlier).where(F.col("_earlier") < F.col("_left"))
        .groupBy(*group).agg(F.max("_second").alias("_until"))
    )


def _mark_relevant(stocked: DataFrame) -> DataFrame:
    """Flag the lines the fold must see; every other line is certainly rejected and changes nothing.

    A product's fold sees about S * ln(S) lines plus one second of lines per
    quantity, however many lines the product has (see :func:`_cutoffs`). The
    cutoffs are written once: marking a line is then a lookup in a small table.
    """
    stocked = stocked.withColumn(
        "_second", F.date_trunc("second", F.coalesce(F.col("arrived_at"), F.lit("0001-01-01").cast("timestamp_ntz"))))
    cutoffs = materialize(_cutoffs(stocked), "stock_cutoffs")
    in_time = F.col("_until").isNull() | (F.col("_second") <= F.col("_until"))
    return (
        stocked.join(cutoffs, ["product_id", "quantity"], "left")
        .withColumn("_relevant", F.col("_eligible") & (F.col("quantity") <= F.col("_stock")) & in_time)
        .drop("_until", "_second")
    )


def _running_use(batches):
    """Running accepted units per product along a range-partitioned, arrival-sorted partition.

    Products are contiguous in the partition; only the product that straddles
    two Arrow batches carries its running sum into the next batch.
    """
    current, carried = None, 0
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        pids = pdf["product_id"].to_numpy()
        used = pdf["_used"].to_numpy(dtype=np.int64)
        local = np.empty(n, dtype=np.int64)
        starts = np.flatnonzero(np.r_[True, pids[1:] != pids[:-1]])
        for s, e in zip(starts, np.r_[starts[1:], n]):
            if pids[s] != current:
                current, carried = pids[s], 0
            local[s:e] = carried + np.cumsum(used[s:e])
            carried = int(local[e - 1])
        out = pdf.drop(columns=["_used", "_tb"])
        out["_local"] = local
        yield out


RUNNING_SCHEMA = (
    "order_id long, product_id long, arrived_at timestamp_ntz, quantity smallint, accepted boolean, "
    "_stock long, _pid int, _local long"
)


def _stock_after(decided: DataFrame, rows_per_task: int, n_rows: int) -> DataFrame:
    """Remaining stock after each line, as a parallel prefix sum.

    The lines are range-partitioned by (product, arrival) into tasks of at most about
    ``rows_per_task`` rows (a tie-breaker lets even identical lines split
    across tasks), each task keeps running sums along its sorted rows, and the
    per-(task, product) totals, a table of about one row per task, become
    offsets. No task holds more than its range, however many lines one
    product or one hour has. The running sums are written once so that the
    task boundaries they depend on stay fixed. Among exact copies the
    accepted one sorts first.
    """
    key = [F.col("product_id"), *[F.col(c) for c in ARRIVAL], F.col("accepted").desc(), F.col("_tb")]
    n_tasks = max(decided.sparkSession.sparkContext.defaultParallelism, -(-n_rows // rows_per_task))
    running = materialize(
        decided.select(
            "order_id", "product_id", "arrived_at", "unit_price", "quantity", "discount", "accepted", "_stock",
            F.when(F.col("accepted"), F.col("quantity")).otherwise(F.lit(0)).cast("long").alias("_used"),
            F.monotonically_increasing_id().alias("_tb"),
        )
        .repartitionByRange(n_tasks, *key)
        .sortWithinPartitions(*key)
        .select("order_id", "product_id", "arrived_at", "quantity", "accepted", "_stock",
                F.spark_partition_id().alias("_pid"), "_used", "_tb")
        .mapInPandas(_running_use, RUNNING_SCHEMA),
        "stock_running_use",
    )
    offsets = (
        running.groupBy("_pid", "product_id").agg(F.max("_local").alias("_total"))
        .select("_pid", "product_id", F.coalesce(
            F.sum("_total").over(Window.partitionBy("product_id").orderBy("_pid")
                                 .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    )
    return running.join(offsets, ["_pid", "product_id"]).withColumn(
        "stock_after", F.col("_stock") - F.col("_offset") - F.col("_local"))


def _fold(stocked: DataFrame) -> DataFrame:
    """Fold lines of stocked products: hash by product, arrival order inside each partition (a
    secondary sort), and stream the sorted partition through the fold batch by batch."""
    return (
        stocked.repartition("product_id")
        .sortWithinPartitions("product_id", *ARRIVAL)
        .select("order_id", "product_id", "arrived_at", "unit_price", "quantity", "discount", "_stock", "_eligible")
        .mapInPandas(fold_sorted_partition, FOLD_SCHEMA)
    )


def stock_admission(lines: DataFrame, products: DataFrame, opening: DataFrame | None = None,
                    taken_pairs: DataFrame | None = None, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """One decision per line: ``accepted`` and ``stock_after`` (null for null stock or unknown product).

    ``opening`` (product_id, units_in_stock) overrides the catalogue stock, and
    ``taken_pairs`` (order_id, product_id) lists pairs accepted earlier, so a
    stream can continue the fold batch after batch. A product of up to
    ``rows_per_task`` lines is folded over all of them in one pass, which also
    gives the remaining stock. One with more is folded over the lines that could
    be accepted only (see :func:`_mark_relevant`), so no task's fold grows with a
    hot product; its remaining stock after each line is a prefix sum over
    range-partitioned tasks of about ``rows_per_task`` lines (see :func:`_stock_after`).
    """
    stock = opening if opening is not None else products.select("product_id", "units_in_stock")
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    joined = (
        lines.select("order_id", "product_id", "arrived_at", "unit_price", "quantity", "discount")
        .join(known, "product_id", "left")
        .join(stock.select("product_id", F.col("units_in_stock").cast("long").alias("_stock")), "product_id", "left")
    )
    if taken_pairs is not None:
        joined = joined.join(pairs_taken_before(taken_pairs, lines), ["order_id", "product_id"], "left")
    else:
        joined = joined.withColumn("_taken", F.lit(None).cast("boolean"))
    eligible = (
        F.coalesce(F.col("_known"), F.lit(False)) & F.col("quantity").isNotNull() & (F.col("quantity") > 0)
        & F.col("_taken").isNull()
    )
    joined = joined.withColumn("_eligible", eligible)

    unknown = joined.where(F.col("_known").isNull()).select(
        "order_id", "product_id", "arrived_at", "quantity", F.lit(False).alias("accepted"),
        F.lit(None).cast("long").alias("stock_after"))

    unlimited = joined.where(F.col("_known") & F.col("_stock").isNull())
    winners = first_valid_lines(unlimited.where(F.col("_eligible"))).select(
        "order_id", "product_id", "arrived_at", "unit_price", "quantity", "discount", F.lit(True).alias("_win"))
    key = ["order_id", "product_id", "arrived_at", "unit_price", "quantity", "discount"]
    # Identical lines collapse to (version, copies); the winning version accepts exactly one copy.
    versions = unlimited.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).alias("v")
    w = winners.alias("w")
    on = [F.col(f"v.{c}").eqNullSafe(F.col(f"w.{c}")) for c in key]
    matched = versions.join(w, on, "left").select(
        "v.order_id", "v.product_id", "v.arrived_at", "v.quantity", "_n",
        F.coalesce(F.col("_win"), F.lit(False)).alias("_win"))
    won = matched.where(F.col("_win")).select(
        "order_id", "product_id", "arrived_at", "quantity", F.lit(True).alias("accepted"))
    lost = repeat_rows(
        matched.select("order_id", "product_id", "arrived_at", "quantity", F.lit(False).alias("accepted"),
                       (F.col("_n") - F.col("_win").cast("long")).alias("_k")),
        "_k",
    )
    unlimited = won.unionByName(lost).withColumn("stock_after", F.lit(None).cast("long"))

    stocked = materialize(joined.where(F.col("_known") & F.col("_stock").isNotNull()).select(
        "order_id", "product_id", "arrived_at", F.col("unit_price").cast("double").alias("unit_price"), "quantity",
        F.col("discount").cast("double").alias("discount"), "_stock", "_eligible"), "stocked_lines")
    hot = materialize(stocked.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_task), "hot_products")
    columns = ["order_id", "product_id", "arrived_at", "quantity", "accepted", "stock_after"]
    folded = _fold(stocked.join(F.broadcast(hot), "product_id", "left_anti")).select(*columns)
    n_hot = hot.agg(F.sum("_n")).first()[0]
    if n_hot:
        marked = _mark_relevant(stocked.join(F.broadcast(hot.select("product_id")), "product_id", "left_semi"))
        certain = marked.where(~F.coalesce(F.col("_relevant"), F.lit(False))).select(
            "order_id", "product_id", "arrived_at", "unit_price", "quantity", "discount", "_stock", F.lit(False).alias("accepted"))
        # Written, since range partitioning reads its input twice.
        decided = materialize(_fold(marked.where(F.col("_relevant"))).drop("stock_after"), "stock_fold").unionByName(certain)
        folded = folded.unionByName(_stock_after(decided, rows_per_task, n_hot).select(*columns))
    return unknown.unionByName(unlimited).unionByName(folded)


def closing_stock(products: DataFrame, decisions: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Each product's stock after its accepted lines; products without accepted lines keep theirs."""
    stock = opening if opening is not None else products.select("product_id", "units_in_stock")
    used = decisions.where(F.col("accepted")).groupBy("product_id").agg(F.sum("quantity").alias("_used"))
    return stock.join(used, "product_id", "left").select(
        "product_id",
        (F.col("units_in_stock").cast("long") - F.coalesce(F.col("_used"), F.lit(0)).cast("long")).alias("units_in_stock"),
    )


def stockouts(decisions: DataFrame) -> DataFrame:
    """Per stocked product with lines: when its remaining stock first reached zero (null if never),
    how many lines were refused for lack of stock, and the units they asked for.

    A refusal for stock is a line of positive quantity that was not accepted while its product had
    stock recorded and its (order, product) pair was not accepted yet; re-deliveries of an accepted
    line and lines of bad quantity are refused for other reasons and not counted.
    """
    pair = Window.partitionBy("order_id", "product_id")
    # Lines without an arrival time count as the first to arrive.
    arrival = F.coalesce("arrived_at", F.lit("0001-01-01").cast("timestamp_ntz"))
    accepted_at = F.min(F.when(F.col("accepted"), arrival)).over(pair)
    stocked = decisions.where(F.col("stock_after").isNotNull()).withColumn("_accepted_at", accepted_at)
    short = (~F.col("accepted") & (F.col("quantity") > 0)
             & (F.col("_accepted_at").isNull() | (arrival < F.col("_accepted_at"))))
    return stocked.groupBy("product_id").agg(
        F.min(F.when(F.col("accepted") & (F.col("stock_after") <= 0), F.col("arrived_at"))).alias("sold_out_at"),
        F.count(F.when(short, F.lit(1))).cast("bigint").alias("n_refused"),
        F.sum(F.when(short, F.col("quantity"))).cast("bigint").alias("units_refused"),
    )


def admission_by_arrival_day(decisions: DataFrame) -> DataFrame:
    """Per product and day of arrival: lines and units accepted, and lines and units refused.

    Shows the days on which demand outran stock. Refused units count only
    lines of positive quantity (units actually asked for); every refused line
    is counted in ``n_refused``. One partial aggregate per task absorbs a hot
    product-day before the shuffle.
    """
    refused = ~F.col("accepted")
    asked = refused & (F.col("quantity") > 0)
    return decisions.groupBy("product_id", F.to_date("arrived_at").alias("arrival_day")).agg(
        F.count(F.when(F.col("accepted"), F.lit(1))).cast("bigint").alias("n_accepted"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("quantity"))), F.lit(0)).cast("bigint")
        .alias("units_accepted"),
        F.count(F.when(refused, F.lit(1))).cast("bigint").alias("n_refused"),
        F.coalesce(F.sum(F.when(asked, F.col("quantity"))), F.lit(0)).cast("bigint").alias("units_refused"),
    )


def reorder_candidates(products: DataFrame, orders: DataFrame, lines: DataFrame, days: int = 30) -> DataFrame:
    """Per stocked product: stock against the average daily units sold over the last ``days`` days of sales.

    The window ends at the ledger's latest sale time, a one-row scalar
    subquery, and covers sales strictly after ``days`` days before it. Lines
    of orders in the window are summed per product before they meet the
    catalogue. ``days_of_stock`` (stock divided by the daily average) is null
    for products without recent sales; the smallest values run out first.
    """
    latest = orders.select(F.max("sold_at")).scalar()
    recent_orders = orders.where(F.col("sold_at") > latest - F.make_dt_interval(F.lit(days))).select("order_id")
    recent = (
        lines.select("order_id", "product_id", "quantity")
        .join(recent_orders, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("_units"))
    )
    units = F.coalesce(F.col("_units"), F.lit(0)).cast("bigint")
    return (
        products.where(F.col("units_in_stock").isNotNull())
        .select("product_id", "product_name", "discontinued", "units_in_stock")
        .join(recent, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "discontinued",
            F.col("units_in_stock").cast("bigint").alias("units_in_stock"),
            units.alias("units_recent"),
            (units.cast("double") / F.lit(float(days))).alias("avg_daily_units"),
            F.when(units > 0, F.col("units_in_stock").cast("double") * F.lit(float(days)) / units.cast("double"))
            .alias("days_of_stock"),
        )
    )


REORDER_CANDIDATES_SQL = """
WITH recent AS (
  SELECT l.product_id, sum(l.quantity) AS units
  FROM order_lines l JOIN sales_orders o ON o.order_id = l.order_id
  WHERE o.sold_at > (SELECT max(sold_at) FROM sales_orders) - INTERVAL 30 DAY
  GROUP BY l.product_id)
SELECT p.product_id, p.product_name, p.discontinued, CAST(p.units_in_stock AS BIGINT) AS units_in_stock,
       CAST(coalesce(r.units, 0) AS BIGINT) AS units_recent,
       CAST(coalesce(r.units, 0) AS DOUBLE) / 30.0 AS avg_daily_units,
       CASE WHEN coalesce(r.units, 0) > 0
            THEN CAST(p.units_in_stock AS DOUBLE) * 30.0 / CAST(r.units AS DOUBLE) END AS days_of_stock
FROM products p LEFT JOIN recent r ON r.product_id = p.product_id
WHERE p.units_in_stock IS NOT NULL
"""
