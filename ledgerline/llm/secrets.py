"""Find secrets: known patterns, and strings whose characters look random.

Everything is a column expression. A match's place follows from the lengths of
the text's pieces between matches, since Spark's functions return matches
without their places.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the group that a length limit holds for, and that limit; in the order in which kinds are listed.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: Strings that may be secrets: whole runs of key characters, judged by how random a window of WINDOW characters gets.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Character classes, narrowest first, with the bits per character from which a window counts as random.
CLASSES = [
    (r"^[0-9a-fA-F]+$", 2.9),
    (r"^[a-z]+$|^[A-Z]+$", 4.0),
    (r"^[A-Za-z]+$", 3.85),
    (r"^[0-9A-Z]+$|^[0-9a-z]+$", 3.5),
    (r"^[0-9A-Za-z]+$", 3.7),
    (r"^[0-9A-Za-z+/_=-]+$", 3.8),
]
#: Strings that only look random: UUIDs, paths, words joined by dashes or underscores, and marked examples.
ALLOWED = [
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^/?(?:[A-Za-z]+[0-9]{0,4}[/_-]+)++[A-Za-z]*[0-9]{0,4}$",  # possessive, so that a long string can't exhaust the stack
    r"(?i)example|sample|dummy|placeholder|changeme|xxxx|1234567",
]
#: Parts of a path or assignment that are words, not keys. The rest of the string is judged without them.
PLAIN_PART = r"^[A-Z]?[a-z]{0,15}[0-9]{0,4}$|^[A-Z]{0,15}[0-9]{0,4}$"
#: Letters alone are only random if both cases have this share of them; names joined by capitals have fewer capitals.
LEAST_CASE = 0.3
SPAN = "array<struct<start:int,rank:int,stop:int,kind:string>>"


def _spans(text: Column, kind: str, rank: int, pattern: str, keep, group: int = 0) -> Column:
    """The spans of those matches for which ``keep(match, group)`` holds; empty where nothing matches."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    gaps = F.transform(F.slice(between, F.lit(1), F.size(found)), F.length)
    pieces = F.zip_with(F.zip_with(gaps, found, lambda g, m: F.struct(g.alias("gap"), m.alias("match"))), groups,
                        lambda p, g: F.struct(p["gap"].alias("gap"), p["match"].alias("match"), g.alias("part")))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        stop = start + F.length(piece["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"), F.lit(kind).alias("kind")))
        spans = F.when(keep(piece["match"], piece["part"]), F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(stop.alias("at"), spans.alias("spans"))

    empty = F.array().cast(SPAN)
    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(empty)


def highest_entropy(word: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters of an ASCII ``word``.

    Each step counts one character in and one out, and corrects the sum of c * log2(c) by those two counts only.
    """
    codes = F.transform(F.split(word, ""), lambda c: F.ascii(c))
    term = lambda c: F.when(c > 1, c * F.log2(c)).otherwise(F.lit(0.0))
    leaving = F.slice(F.concat(F.array_repeat(F.lit(-1), window), codes), F.lit(1), F.length(word))
    steps = F.zip_with(codes, leaving, lambda new, old: F.struct(new.alias("new"), old.alias("old")))
    count = lambda counts, code: F.coalesce(F.get(counts, code), F.lit(0))

    def step(s: Column, x: Column) -> Column:
        new, old = count(s["counts"], x["new"]), count(s["counts"], x["old"])
        gone = F.when(x["old"] >= 0, term(old - 1) - term(old)).otherwise(0.0)
        total = s["sum"] + F.when(x["new"] != x["old"], term(new + 1) - term(new) + gone).otherwise(0.0)
        counts = F.transform(s["counts"], lambda c, i: c + (i == x["new"]).cast("int") - (i == x["old"]).cast("int"))
        seen = s["seen"] + 1
        entropy = F.log2(F.lit(float(window))) - total / window
        best = F.when(seen >= window, F.greatest(s["best"], entropy)).otherwise(s["best"])
        return F.struct(counts.alias("counts"), total.alias("sum"), seen.alias("seen"), best.alias("best"))

    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("seen"),
                     F.lit(0.0).alias("best"))
    return F.aggregate(steps, start, step, lambda s: s["best"])


def without_plain_parts(word: Column) -> Column:
    """The parts of ``word`` between separators that aren't plain words, unless too little is left to judge."""
    rest = F.array_join(F.filter(F.split(word, "[/=_]"), lambda part: ~part.rlike(PLAIN_PART)), "/")
    return F.when(word.rlike("[/=_]") & (F.length(rest) >= WINDOW), rest).otherwise(word)


def looks_random(word: Column) -> Column:
    """Whether no allow-list entry fits ``word`` and a window reaches the entropy of its class.

    Strings without letters are numbers. Letters alone need a fair share of each case, or just one case.
    """
    least = reduce(lambda rest, c: F.when(word.rlike(c[0]), c[1]).otherwise(rest), reversed(CLASSES), F.lit(99.0))
    capitals = F.regexp_count(word, F.lit("[A-Z]")) / F.length(word)
    mixed = word.rlike("[A-Za-z]") & (word.rlike("[0-9]") | word.rlike("^[a-z]+$|^[A-Z]+$")
                                      | (word.rlike("^[A-Za-z]+$") & capitals.between(LEAST_CASE, 1 - LEAST_CASE)))
    allowed = reduce(lambda a, b: a | b, [word.rlike(p) for p in ALLOWED])
    return F.when(mixed & ~allowed, highest_entropy(word) >= least).otherwise(F.lit(False))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of every row: ``doc_id``, a count per kind (``n_assign`` ...), ``base_sha256`` and ``spans``.

    ``spans`` lists kind:start:stop in code points, stop exclusive, by start and
    then kind. Random-looking strings (kind ``entropy``) are added where no
    pattern already covers them. ``base_sha256`` is the digest of the list
    without them. Null and empty texts have none. Each row is scanned by itself. No rows give no rows.
    """
    text = F.col("_text")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    found = texts.withColumns({
        kind: _spans(text, kind, i, pattern, lambda match, part, least=least: F.length(part) >= least, group)
        for i, (kind, pattern, group, least) in enumerate(PATTERNS)
    } | {"random": _spans(text, "entropy", len(PATTERNS), CANDIDATE, lambda match, part: F.exists(F.array(without_plain_parts(match)), looks_random))})
    base = F.concat(*[F.col(p[0]) for p in PATTERNS])
    covered = lambda s: F.exists(F.col("base"), lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"]))
    return (
        found.select("doc_id", *[p[0] for p in PATTERNS], "random", base.alias("base"))
        .withColumn("added", F.filter("random", lambda s: ~covered(s)))
        .select("doc_id", *[F.size(p[0]).cast("long").alias(f"n_{p[0]}") for p in PATTERNS],
                F.size("added").cast("long").alias("n_entropy"),
                F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(F.concat("base", "added")).alias("spans"))
    )
