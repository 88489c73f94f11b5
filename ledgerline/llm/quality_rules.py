"""Line-first cleaning: judge and remove lines, then reject documents that lose too much text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import fresh_name, id_and_text, id_type, slices

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
#: Window of the repeated-words count, and the limits of the base rules.
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 0.3
#: Line rules: symbols a word, words equal to the one before, words of a line that may lack an end mark.
MOST_SYMBOLS = 0.25
MOST_ECHOES = 0.5
LABEL_WORDS = 10
#: Share of its words that a document may lose.
MOST_LOST = 0.5
END_MARKS = tuple(x.encode() for x in ".!?:;…。！？\"'”’»)")
#: Phrases of notices and buttons. Each needs more than one telling word, so that prose about cookies or logins stays.
BOILERPLATE = re.compile(
    rb"all rights reserved|(read|accept|agree to|see|view) (our|the) (terms|privacy policy)|terms of (use|service) (and|&|\|)|privacy policy (and|&|\|)"
    rb"|(uses?|accept|allow|manage|reject) (all |our )?cookies|cookie (policy|settings|preferences|notice)|(enable|requires?) javascript"
    rb"|lorem ipsum dolor|subscribe (now|today|to (our|the|this) (newsletter|channel|feed|mailing list))|(sign|log) ?(in|up) (here|now|to (continue|comment|reply|read))"
    rb"|click here (to|for)|read more (\xc2\xbb|\.\.\.|\xe2\x80\xa6|>)|share this (page|post|article|story) (on|via|with)|back to top"
    rb"|(licen[sc]ed|released) under (the|a) [\w .-]*licen[sc]e|copyright (\(c\)|\xc2\xa9)|\xc2\xa9 ?\d{4}", re.I)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more in the text.

    Windows are compared exactly: equal halves get equal numbers, doubled until a window is covered.
    """
    if len(words) <= window:
        return 0
    number: dict[bytes, int] = {}
    ranks = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    if len(number) == len(words):
        return 0
    width = 1
    while width < window:
        step = min(width, window - width)
        ranks = np.unique(ranks[:-step] * (len(words) + 1) + ranks[step:], return_inverse=True)[1]
        width += step
    twice = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def line_fails(line: bytes, words: list[bytes]) -> bool:
    """Whether a line (with words) is navigation, markup, an echo or boilerplate rather than prose."""
    symbols = len(line) - len(line.translate(None, SYMBOLS))
    if symbols > MOST_SYMBOLS * len(words):
        return True
    if len(words) < LABEL_WORDS and not words[-1].endswith(END_MARKS):
        return True
    if len(words) > 3 and sum(a == b for a, b in zip(words, words[1:])) > MOST_ECHOES * (len(words) - 1):
        return True
    return len(words) < 3 * LABEL_WORDS and BOILERPLATE.search(line) is not None


def judge(text: bytes) -> tuple[int, int, int, int, int, bool, bool, int, bytes]:
    """The counts, ``base_failed``, ``kept``, the words lost and the cleaned text of one document."""
    words = text.split()
    characters = len(text.translate(None, WHITE_SPACE).decode())
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    seen: set[bytes] = set()
    duplicates, lost, left = 0, 0, []
    for line in text.split(b"\n"):
        own = line.split()
        if own:
            again = line in seen
            duplicates += again
            seen.add(line)
            if again or line_fails(line, own):
                lost += len(own)
                continue
        left.append(line)
    repeated = repeated_words(words)
    failed = len(words) < LEAST_WORDS or repeated > MOST_REPEATED * len(words)
    return len(words), characters, symbols, duplicates, repeated, failed, not failed and lost <= MOST_LOST * len(words), lost, b"\n".join(left)


NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost_words"]


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict for every row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``n_lost_words``.

    Null and empty texts have no words and fail. Each row is judged by itself. No rows give no rows.
    """
    kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.int64()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            columns = list(zip(*[judge(t)[:8] for t in part["text"].cast(pa.binary()).to_pylist()]))
            yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, columns, kinds)], ["doc_id", *NAMES])

    schema = f"doc_id {id_type(docs, id_col)}, n_words long, word_chars long, n_symbols long, n_dup_lines long, " \
             "n_repeat_words long, base_failed boolean, kept boolean, n_lost_words long"
    return id_and_text(docs, id_col, text_col).mapInArrow(run, schema)


def clean_documents(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """The rows of ``docs`` that are kept, without their failing lines; a column ``length_col`` follows the new text.

    Null and empty texts go. Rows that repeat, or lack an id, are judged each by itself. No rows give no rows.
    """
    name = fresh_name(docs)

    def clean(text: str | None) -> str | None:
        verdict = judge((text or "").encode())
        return verdict[8].decode() if verdict[6] else None

    # Not deterministic as far as Spark knows: else it would judge each text for the filter and again for the column.
    cleaned = F.pandas_udf(lambda texts: texts.map(clean), "string").asNondeterministic()
    kept = docs.withColumn(name, cleaned(F.col(text_col))).where(F.col(name).isNotNull())
    new = {text_col: F.col(name)}
    if length_col in docs.columns:
        new[length_col] = F.length(name).cast(docs.schema[length_col].dataType)
    return kept.withColumns(new).select(*docs.columns)
