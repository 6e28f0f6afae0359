"""Detection of license texts, notices and references in documents.

Ordered signature rules run over a text's words.  A rule is tried only where its
keyword occurs.  Of overlapping detections the wider one stands if it contains
the other, else the one whose rule comes first.  Everything is a column
expression, so a scan needs neither shuffles nor Python workers.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.llm.license_rules import PHRASES, Rule, all_rules

_FOUND = "array<struct<first:bigint,back:bigint,rule:int,label:string,weight:double>>"
#: Occurs in no text once it is split into words.
_MARK = "\x01"
_BLOCK = 256


def spaced_words(text: Column) -> Column:
    """Lower-case words with one space between and around them; one space if there are none."""
    # Two letters beyond ASCII become ASCII letters in lower case: keep them apart.
    plain = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("⺀")),
                      F.lit("İ"), F.lit("⺀"))
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(plain), F.lit(" ")),
                            r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _rule_table(rules: list[Rule]) -> Column:
    """The rules by keyword, as one constant."""
    numbered = sorted(enumerate(rules), key=lambda x: (x[1].keyword, x[0]))
    return F.array(*(F.struct(F.lit(keyword.strip()).alias("keyword"), F.array(*(
        F.struct(F.lit(i).alias("rule"), F.lit(r.label).alias("label"), F.lit(r.pattern).alias("pattern"),
                 F.lit(r.weight).alias("weight")) for i, r in own)).alias("rules"))
        for keyword, own in groupby(numbered, key=lambda x: x[1].keyword)))


def _places(words: Column, rule: Column) -> Column:
    """Every place of one rule: first word, minus the word after the last, and the rule."""
    # With a mark before each match, the words that hold one tell where matches begin.
    marked = F.split(F.regexp_replace(words, rule["pattern"], F.lit(f"{_MARK}$0")), " ")
    begins = F.filter(F.transform(marked, lambda word, i: F.when(F.contains(word, F.lit(_MARK)), i.cast("long"))), lambda i: i.isNotNull())
    found = F.filter(F.array(F.regexp_extract_all(words, rule["pattern"], F.lit(0))), lambda f: F.size(f) > 0)
    return F.flatten(F.transform(found, lambda f: F.transform(begins, lambda at, i: F.struct(
        at.alias("first"), (-(at + _spaces(F.get(f, i)))).alias("back"), rule["rule"].alias("rule"),
        rule["label"].alias("label"), rule["weight"].alias("weight")))))


def _standing(places: Column) -> Column:
    """Places left after overlaps are resolved; ``places`` are in order of their first word, the widest first."""
    def meet(state: Column, new: Column) -> Column:
        last = state["last"]
        apart = last.isNull() | (new["first"] >= -last["back"])
        inside = new["back"] >= last["back"]
        return F.struct(
            F.when(apart | (~inside & (new["rule"] < last["rule"])), new).otherwise(last).alias("last"),
            F.when(apart & last.isNotNull(), F.concat(state["done"], F.array(last))).otherwise(state["done"]).alias("done"))

    def meet_block(state: Column, block: Column) -> Column:
        # Lists grow by copying, so a long one is put together from blocks.
        met = F.aggregate(F.slice(places, block * _BLOCK + 1, _BLOCK), F.struct(state["last"].alias("last"), empty.alias("done")), meet)
        return F.transform(F.array(met), lambda m: F.struct(m["last"].alias("last"), F.concat(state["done"], m["done"]).alias("done")))[0]

    empty = F.array().cast(_FOUND)
    none = F.lit(None).cast(_FOUND.removeprefix("array<").removesuffix(">"))
    return F.aggregate(F.sequence(F.lit(0), F.floor(F.size(places) / _BLOCK).cast("int")), F.struct(none.alias("last"), empty.alias("done")),
                       meet_block, lambda s: F.filter(F.concat(s["done"], F.array(s["last"])), lambda p: p.isNotNull()))


def scan_licenses(docs: DataFrame, text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """The documents with ``n_words``, ``places`` and ``licenses``.

    ``places`` holds every match of every rule, ``licenses`` those that stand once
    overlaps are resolved.  Each has ``first`` (its first word, from 0), ``back``
    (minus the position after its last word), ``rule``, ``label`` and ``weight``.
    Null and empty texts have no words and no places.  Columns of these names in
    ``docs`` are replaced.
    """
    table = _rule_table(rules or all_rules())
    kept = [F.col(c) for c in docs.columns if c not in ("n_words", "places", "licenses")]
    words = docs.select(*kept, spaced_words(F.col(text)).alias("__words"))
    tried = F.flatten(F.transform(F.filter(table, lambda g: F.contains(F.col("__words"), g["keyword"])), lambda g: g["rules"]))
    found = words.select(*kept, (_spaces(F.col("__words")) - 1).alias("n_words"), F.array_sort(F.flatten(
        F.transform(tried, lambda r: _places(F.col("__words"), r)))).alias("places"))
    return found.select(*kept, "n_words", "places", _standing(F.col("places")).alias("licenses"))


def license_summary(scanned: DataFrame) -> DataFrame:
    """``scan_licenses`` reduced to labels, the extent of the outright phrases, and a score.

    ``score`` is the weight of the strongest license that stands, 0 if there is none.
    """
    phrases = F.filter("places", lambda p: p["rule"] < len(PHRASES))
    labels = F.array_distinct(F.transform("phrases", lambda p: p["label"]))
    return scanned.withColumn("phrases", phrases).select(
        *(c for c in scanned.columns if c not in ("places", "licenses", "text")),
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.transform("phrases", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("phrases", lambda p: p["first"])).alias("last_word"),
        F.array_join(F.array_sort(labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, F.transform("licenses", lambda p: p["label"]))), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda p: p["weight"])), F.lit(0.0)).alias("score"))
