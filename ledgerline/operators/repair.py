"""Repair a ledger so that it satisfies every declared constraint.

Tables are repaired parents first, since a reference must point to a row that
stays. A row goes to quarantine if a required column breaks a rule; a value in
any other column that breaks one is cleared, and its row stays. Order lines have
required columns only, so they are admitted or refused as whole rows
(:func:`ledgerline.operators.admission.accept_lines`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.keys import row_key
from ledgerline.schema import LEDGER, RULES


def _broken(tests: list[tuple[str, Column]]) -> Column:
    """The names of the columns for which one of ``tests`` (column, condition) holds."""
    return F.array_distinct(F.array_compact(F.array(*[F.when(test, F.lit(column)) for column, test in tests])))


def _is_lost(name: str) -> Column:
    return F.arrays_overlap("_broken", F.array(*[F.lit(c) for c in LEDGER[name].required]))


def _add_unknown_references(judged: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Add ``column`` to ``_broken`` where its reference is none of ``parent_keys``."""
    parents = parent_keys.toDF("_parent").distinct()
    unknown = F.col(column).isNotNull() & F.col("_parent").isNull()
    return judged.join(parents, F.col(column) == F.col("_parent"), "left").withColumn(
        "_broken", F.when(unknown, F.array_union("_broken", F.array(F.lit(column)))).otherwise(F.col("_broken"))
    ).drop("_parent")


def judge_rows(name: str, rows: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    """``rows`` of table ``name`` with ``_broken``: the columns whose values break a rule.

    ``kept`` holds the repaired parent tables. A supervisor must be an employee
    who stays and has a smaller id; whether an employee stays doesn't depend on
    their own supervisor.
    """
    spec = LEDGER[name]
    tests = [(c, F.col(c).isNull()) for c in spec.required]
    tests += [(c, F.char_length(c) > limit) for c, limit in spec.limits.items()]
    tests += [(predicate.split()[0], ~F.expr(predicate)) for table, _, predicate in RULES if table == name]
    if name == "employees":
        tests.append(("supervisor_id", F.col("supervisor_id") >= F.col("employee_id")))
    judged = rows.withColumn("_broken", _broken(tests))
    if name == "employees":
        judged = _add_unknown_references(judged, "supervisor_id", judged.where(~_is_lost(name)).select("employee_id"))
    for fk in spec.foreign_keys:
        judged = _add_unknown_references(judged, fk.column, kept[fk.parent].select(fk.parent_column))
    return judged


def repaired_rows(name: str, judged: DataFrame) -> DataFrame:
    """The rows that stay, with the values that break a rule cleared."""
    return judged.where(~_is_lost(name)).select(
        *[F.when(~F.array_contains("_broken", c), F.col(c)).alias(c) for c in LEDGER[name].column_names])


def lost_rows(name: str, judged: DataFrame) -> DataFrame:
    """The rows that go to quarantine, as they were."""
    return judged.where(_is_lost(name)).select(*LEDGER[name].column_names)


def _change(column: Column, action: str) -> Column:
    return F.struct(column.cast("string").alias("column_name"), F.lit(action).alias("action"))


def changes(name: str, judged: DataFrame) -> DataFrame:
    """One row per row in quarantine and per cleared value: ``table_name``, ``row_key``, ``column_name``, ``action``."""
    cleared = F.transform("_broken", lambda c: _change(c, "cleared"))
    found = F.when(_is_lost(name), F.array(_change(F.lit(None), "quarantined"))).otherwise(cleared)
    return judged.select(F.lit(name).alias("table_name"), row_key(name).alias("row_key"), F.inline(found))


def refused_lines(lines: DataFrame) -> DataFrame:
    """The changes that order lines in quarantine stand for."""
    return lines.select(F.lit("order_lines").alias("table_name"), row_key("order_lines").alias("row_key"),
                        F.lit(None).cast("string").alias("column_name"), F.lit("quarantined").alias("action"))
