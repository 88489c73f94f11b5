"""A plain-Python, one-line-at-a-time model of the landing load, used as the test oracle.

It reads the same Parquet tables, parses each file with the ``csv`` module and
applies the load rules sequentially, file by file in load order, exactly as a
row-at-a-time constrained store would.
"""

import csv
import re
from datetime import datetime
from decimal import Decimal

import duckdb

from ledgerline.schema import LEDGER, LOAD_ORDER, RULES

EXPECTED = {f"{t}.csv": t for t in LOAD_ORDER}
RANGES = {"bigint": (-(2**63), 2**63 - 1), "smallint": (-32768, 32767), "int": (-(2**31), 2**31 - 1)}


def parse_files(base):
    rows = duckdb.sql(f"SELECT DISTINCT file_name, line_no, line FROM '{base}/landing_csv.parquet'").fetchall()
    files = {}
    for f, n, line in rows:
        files.setdefault(f, {})
        if not f.endswith(".csv"):
            continue
        if line.endswith("\r"):
            line = line[:-1]
        if line == "":
            continue
        files[f][n] = next(csv.reader([line]))
    return files


def strict(text, dtype):
    """(value, failed)"""
    if dtype == "string":
        return text, False
    if text is None or text == "":
        return None, False
    if dtype in RANGES:
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return None, True
        v = int(text)
        lo, hi = RANGES[dtype]
        return (v, False) if lo <= v <= hi else (None, True)
    if dtype.startswith("decimal("):
        p, s = map(int, dtype[8:-1].split(","))
        if not re.fullmatch(rf"[+-]?[0-9]+(\.[0-9]{{0,{s}}})?", text):
            return None, True
        v = Decimal(text)
        digits = len(text.lstrip("+-").split(".")[0].lstrip("0"))
        return (v, False) if digits <= p - s else (None, True)
    if dtype == "boolean":
        return ({"1": True, "0": False}[text], False) if text in ("0", "1") else (None, True)
    if dtype == "timestamp_ntz":
        try:
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
                raise ValueError
            return datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), False
        except ValueError:
            return None, True
    raise ValueError(dtype)


def columns(table):
    return [(c, t) for c, t in LEDGER[table].columns if c != "arrived_at"]


def type_line(fields, n_header, table, with_defaults=True):
    spec = LEDGER[table]
    row, bad = {}, []
    for i, (c, t) in enumerate(columns(table)):
        if i < n_header:
            v, failed = strict(fields[i] if i < len(fields) else None, t)
            if failed:
                bad.append(c)
            row[c] = v
        else:
            d = spec.defaults.get(c) if with_defaults else None
            if d is None:
                row[c] = None
            elif t == "boolean":
                row[c] = d == "true"
            else:
                row[c] = strict(d, t)[0]
    return row, bad


def key_of(table, row):
    spec = LEDGER[table]
    vals = [row[k] for k in spec.key]
    if any(v is None for v in vals):
        return None
    return "|".join(str(v) for v in vals)


def stored_keys(base):
    out = {}
    for t in LOAD_ORDER:
        cols = ", ".join(LEDGER[t].key)
        out[t] = set()
        for r in duckdb.sql(f"SELECT {cols} FROM '{base}/{t}.parquet'").fetchall():
            if all(v is not None for v in r):
                out[t].add("|".join(str(v) for v in r))
    return out


def check_rule(table, row):
    for t, _, pred in RULES:
        if t != table:
            continue
        expr = pred.replace("AND", "and")
        env = dict(row)
        names = [n for n in env if n in expr]
        if any(env[n] is None for n in names):
            continue
        if not eval(expr, {}, env):
            return True
    return False


def simulate(base):
    files = parse_files(base)
    stored = stored_keys(base)
    loaded = {t: set() for t in LOAD_ORDER}
    folders = sorted({f.rsplit("/", 1)[0] for f in files})
    report, rules_out = [], []
    present = set(files)
    for folder in folders:
        for f in sorted(x for x in present if x.rsplit("/", 1)[0] == folder and x.rsplit("/", 1)[1] not in EXPECTED):
            report.append((f, None, "skipped", 0, None))
        for base_name, table in EXPECTED.items():
            f = f"{folder}/{base_name}"
            if f not in present:
                report.append((f, table, "missing", 0, None))
                rules_out.append((f, "missing_file", 0, None))
                continue
            lines = files[f]
            n_header = len(lines[1]) if 1 in lines else None
            spec = LEDGER[table]
            seen_keys, broken, rows = set(), {}, []
            for n in sorted(k for k in lines if k > 1):
                fields = lines[n]
                rs = []
                if len(fields) != n_header:
                    rs = ["field_count"]
                else:
                    row, bad = type_line(fields, n_header, table)
                    if bad:
                        rs = ["cast"]
                    else:
                        if any(row[c] is None for c in spec.required if c != "arrived_at"):
                            rs.append("not_null")
                        if any(row[c] is not None and len(row[c]) > m for c, m in spec.limits.items()):
                            rs.append("length")
                        if check_rule(table, row):
                            rs.append("check")
                        for fk in spec.foreign_keys:
                            v = row[fk.column]
                            if v is not None and str(v) not in stored[fk.parent] | loaded[fk.parent]:
                                rs.append("foreign_key")
                                break
                        k = key_of(table, row)
                        if k is not None and (k in stored[table] or k in loaded[table] or k in seen_keys):
                            rs.append("duplicate_key")
                        if table == "employees" and row["supervisor_id"] is not None:
                            s = str(row["supervisor_id"])
                            if s not in stored["employees"] and s not in loaded["employees"] and s not in seen_keys:
                                rs.append("supervisor")
                        if k is not None:
                            seen_keys.add(k)
                        rows.append(row)
                for r in rs:
                    broken.setdefault(r, []).append(n)
            if broken:
                first = min(min(v) for v in broken.values())
                report.append((f, table, "rejected", 0, first))
                for r, ns in broken.items():
                    rules_out.append((f, r, len(ns), min(ns)))
            else:
                report.append((f, table, "loaded", len(rows), None))
                loaded[table] |= {key_of(table, r) for r in rows}
    return report, rules_out


def routed(files):
    return {f: EXPECTED[f.rsplit("/", 1)[1]] for f in files if f.rsplit("/", 1)[1] in EXPECTED}


def primary_key_model(base):
    files = parse_files(base)
    stored = stored_keys(base)
    out, seen = [], {}
    for f, table in sorted(routed(files).items()):
        if table == "order_lines":
            continue
        for n in sorted(k for k in files[f] if k > 1):
            key = files[f][n][0]
            if key in stored[table]:
                out.append((table, f, n, key, "stored"))
            elif key in seen.setdefault(table, set()):
                out.append((table, f, n, key, "batch"))
            seen[table].add(key)
    return out


def quarantine_model(base):
    files = parse_files(base)
    stored = stored_keys(base)
    routes = routed(files)

    def first_ids(table):
        ids = set()
        for f, t in routes.items():
            if t == table:
                for n, fields in files[f].items():
                    if n > 1 and re.fullmatch(r"[+-]?[0-9]+", fields[0] or "x"):
                        ids.add(str(int(fields[0])))
        return ids

    orders = stored["sales_orders"] | first_ids("sales_orders")
    products = stored["products"] | first_ids("products")
    pairs = set(stored["order_lines"])
    out = []
    for f in sorted(f for f, t in routes.items() if t == "order_lines"):
        lines = files[f]
        nh = len(lines[1])
        for n in sorted(k for k in lines if k > 1):
            fields = lines[n]
            rule = None
            if len(fields) != nh:
                rule = "field_count"
            else:
                row, bad = type_line(fields, nh, "order_lines")
                key = key_of("order_lines", row)
                if bad:
                    rule = "cast"
                elif any(row[c] is None for c in ("order_id", "product_id", "unit_price", "quantity", "discount")):
                    rule = "not_null"
                elif check_rule("order_lines", row):
                    rule = "check"
                elif str(row["order_id"]) not in orders or str(row["product_id"]) not in products:
                    rule = "foreign_key"
                elif key in pairs:
                    rule = "duplicate_key"
                else:
                    pairs.add(key)
            out.append((f, n, "loaded" if rule is None else "quarantined", rule))
    return out
