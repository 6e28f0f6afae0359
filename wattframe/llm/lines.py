"""Removal of passages that occur more than once in a collection.

Lines are hashed in overlapping windows of three.  A window found again later,
in the same document or another one, marks its lines for removal; the marks of
neighbouring windows merge, so a repeated passage of any length goes as a whole.
Long lines are cut at words that their content picks out, so that a passage is
also found in the middle of a line.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.session import reliable_checkpoint

#: What ends a line: a line feed, and also a sentence, since many documents hold
#: a whole paragraph in one line.  The end belongs to its line, so that joined
#: lines give the text again.
LINE_ENDS = ("\n", ". ", "! ", "? ")
#: Lines of more characters than this also end at words chosen by their content.
LONG_LINE = 160
#: Such a word has the smallest hash among this many words on either side of it.
REACH = 3
_END = "\x01"
_ESCAPES = (("\x02", "\x02b"), (_END, "\x02a"))


def _replaced(text: Column, pairs: Iterable[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _cut_at_words(line: Column) -> Column:
    """The line with an end after each word whose hash is the smallest around it.

    The choice depends only on the words nearby, so a passage is cut alike wherever
    it stands.  Ends are more than ``REACH`` words apart unless words repeat.
    """
    def smallest(hashes: Column, i: Column) -> Column:
        nearby = (F.get(hashes, i + k) for k in range(-REACH, REACH + 1) if k)
        return F.get(hashes, i) <= F.least(*nearby)

    return _named(F.split(line, " "), lambda words: _named(
        F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: F.array_join(F.transform(
            words, lambda word, i: F.when(smallest(hashes, i), F.concat(word, F.lit(_END))).otherwise(word)), " ")))


def _lines(text: Column) -> Column:
    """The text's lines, with control characters escaped as ``_text`` takes them back."""
    marked = _replaced(F.coalesce(text, F.lit("")), [*_ESCAPES, *((end, end + _END) for end in LINE_ENDS)])
    return F.flatten(F.transform(F.split(marked, _END), lambda line: F.when(
        F.length(line) > LONG_LINE, F.split(_cut_at_words(line), _END)).otherwise(F.array(line))))


def _text(lines: Column) -> Column:
    return _replaced(F.array_join(lines, ""), [(new, old) for old, new in reversed(_ESCAPES)])


def line_windows(docs: DataFrame, text: str, order: str, size: int) -> DataFrame:
    """One row for each window: its hash, its document and the position of its first line."""
    lines = F.transform(_lines(F.col(text)), lambda line: F.xxhash64(F.trim(_replaced(line, [("\r", " "), ("\n", " "), ("\t", " ")]))))
    blank = F.xxhash64(F.lit(""))
    hashes = F.transform(
        F.when(F.size("lines") >= size, F.sequence(F.lit(1), F.size("lines") - (size - 1))),
        lambda i: F.when(F.exists(F.slice("lines", i, size), lambda h: h != blank),
                         F.xxhash64(*(F.element_at("lines", (i + k).cast("int")) for k in range(size)))))
    return (docs.select(F.col(order).alias("first_order"), _row_key(text, order).alias("row_key"), lines.alias("lines"))
            .select("first_order", "row_key", F.posexplode(hashes).alias("at", "window"))
            .where("window is not null"))


def _row_key(text: str, order: str) -> Column:
    return F.xxhash64(F.col(order), F.col(text))


def repeated_lines(docs: DataFrame, text: str = "text", order: str = "doc_id", *, size: int = 3) -> DataFrame:
    """Lines to remove from each document: ``row_key`` and ``covered``, positions from 0.

    Of equal windows the one in the document with the smallest ``order`` (null
    first) and the smallest position stays.  A later window that overlaps it
    covers only what comes after it.
    """
    windows = line_windows(docs, text, order, size)
    place = F.struct("first_order", "row_key", "at")
    # Stored, so that the join deals out both sides itself and can split a frequent window.
    repeated = reliable_checkpoint(
        windows.groupBy("window").agg(F.min(place).alias("kept"), F.count("*").alias("n"))
        .where("n > 1").select("window", "kept"))
    later = (windows.drop("first_order").join(repeated, "window")
             .where((F.col("row_key") != F.col("kept.row_key")) | (F.col("at") != F.col("kept.at"))))
    start = F.when((F.col("row_key") == F.col("kept.row_key")), F.greatest("at", F.col("kept.at") + size)).otherwise(F.col("at"))
    return (later.select("row_key", start.alias("start"), (F.col("at") + size - 1).alias("end")).where("start <= end")
            .groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
            .select("row_key", F.array_distinct(F.flatten(F.transform(
                "spans", lambda s: F.sequence(s["start"], s["end"])))).alias("covered")))


def drop_repeated_lines(docs: DataFrame, text: str = "text", order: str = "doc_id", *, size: int = 3) -> DataFrame:
    """The documents without their later copies of repeated passages, and ``removed_lines``.

    Texts of fewer than ``size`` lines have no window and stay as they are, and so
    do windows of blank lines.  A long line counts as several (see ``LONG_LINE``), so
    a text of one line has windows too unless it is short or has no spaces.  Rows equal in ``order`` and text count as one
    document and are treated alike.  A null text stays null.  A column ``removed_lines`` is replaced.
    """
    marked = docs.withColumn("__row_key", _row_key(text, order))
    covered = repeated_lines(docs, text, order, size=size).select(
        F.col("row_key").alias("__key"), F.col("covered").alias("__covered"))
    joined = marked.join(covered, F.col("__row_key") == F.col("__key"), "left")
    rest = _named(_lines(F.col(text)), lambda lines: _text(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__covered")), lambda i: F.get(lines, i))))
    rest = F.when(F.col("__covered").isNull(), F.col(text)).otherwise(rest)
    return joined.select(
        *(rest.alias(c) if c == text else F.col(c) for c in docs.columns if c != "removed_lines"),
        F.coalesce(F.size("__covered"), F.lit(0)).alias("removed_lines"))
