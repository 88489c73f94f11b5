"""Codes that differ by up to two typing errors, found through an index of shortened codes.

Two codes are at distance 2 or less only if some code is left of both when up to
two characters are taken out of each. Every code is therefore listed under all that
can be left of it, codes that share an entry are compared, and no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.reports import fold_text

MOST_ERRORS = 2


def shortened(code: Column, errors: int = MOST_ERRORS) -> Column:
    """The distinct strings left of ``code`` when up to ``errors`` characters are taken out."""
    def shorter(text: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.length(text)), lambda i: i > 0)
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    found = latest = F.array(code)
    for _ in range(errors):
        latest = F.array_distinct(F.flatten(F.transform(latest, shorter)))
        found = F.concat(found, latest)
    return F.array_distinct(found)


def similar_codes(left: DataFrame, right: DataFrame, errors: int = MOST_ERRORS) -> DataFrame:
    """Pairs of ``left`` and ``right`` codes (a column ``code`` each) at distance 1 to ``errors``: ``code``, ``other``, ``distance``.

    Codes without a partner of similar length are left out before they are
    listed, as a very long text has very many shortened forms. The lists have
    many times the rows of the codes, so both are shuffled, never broadcast.
    """
    near_sizes = lambda codes: codes.select(F.explode(F.sequence(
        F.length("code") - errors, F.length("code") + errors)).alias("size")).distinct()
    index = lambda codes, others: (
        codes.distinct().join(near_sizes(others), F.length("code") == F.col("size"), "left_semi")
        .select("code", F.explode(shortened(F.col("code"), errors)).alias("left_over")))
    pairs = index(left, right).join(index(right, left).withColumnRenamed("code", "other").hint("merge"), "left_over")
    # Measured before pairs are made distinct, since most that share an entry are further apart.
    return pairs.select("code", "other", F.levenshtein("code", "other", errors).alias("distance")).where(
        F.col("distance").between(1, errors)).distinct()


def mistyped_customer_codes(strays: DataFrame, customers: DataFrame, errors: int = MOST_ERRORS) -> DataFrame:
    """Which customers each of the unknown codes in ``strays`` (``customer_id``, one row per order) may mean.

    Returns ``order_code``, ``n_orders``, ``customer_id`` and ``distance``, with
    nulls for a code that no customer is near to. Codes are compared without
    case, accents and outer spaces.
    """
    unknown = strays.groupBy(F.col("customer_id").alias("order_code")).agg(F.count("*").alias("n_orders")).withColumn(
        "code", fold_text("order_code"))
    known = customers.select("customer_id", fold_text("customer_id").alias("other"))
    near = similar_codes(unknown.select("code"), known.select(F.col("other").alias("code")), errors).hint("merge").join(known, "other")
    return unknown.join(near.hint("merge"), "code", "left").select("order_code", "n_orders", "customer_id", "distance")
