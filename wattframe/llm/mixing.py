"""Mixing sources to target weights.

Every source gets a quota of words from its weight.  A document is then due a
fractional number of copies, the same for all documents of its source, and the
fractions are rounded so that their sum stays as it is: two documents at a time
exchange their fractions at random until one of them is whole (pivotal
sampling).  Small groups of a source's documents do so independently; each is
left with at most one fraction, and these meet in further rounds until one
fraction per source remains.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.session import reliable_checkpoint

#: Documents whose fractions are rounded together in one step.
GROUP = 128


def quotas(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5,
           most: float = 2.0) -> DataFrame:
    """Words to take from each source: columns ``source, source_size, documents, target``.

    ``sizes`` has columns ``source`` and ``size``.  Sources in order of their code
    points, null last, take the weights in turn.  Together they share ``budget``
    times all words.  No source gives more than ``most`` times its own; what is
    above that goes to the others by weight.
    """
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    # One row per source: sources are names of collections, not documents.
    rows = totals.collect()
    rows.sort(key=lambda r: (r.source is None, r.source or ""))
    share = {i: weights[i % len(weights)] for i in range(len(rows))}
    left, open_, target = budget * sum(r.source_size for r in rows), set(share), {}
    while open_:
        unit = left / sum(share[i] for i in open_)
        full = {i for i in open_ if share[i] * unit >= most * rows[i].source_size}
        for i in full or open_:
            target[i] = float(most * rows[i].source_size if full else share[i] * unit)
        if not full:
            break
        left -= sum(target[i] for i in full)
        open_ -= full
    return spark.createDataFrame(
        [(r.source, int(r.source_size), int(r.documents), target[i]) for i, r in enumerate(rows)],
        "source string, source_size long, documents long, target double")


def _exchange(units: Column) -> Column:
    """Round a group's fractions: ``(open, done)`` with at most one unit left open.

    The open unit meets the next one.  If their fractions sum to less than one,
    one of them gets all of it and the other none; else one gets a whole copy
    and the other the rest.  The chances are such that each document's expected
    share stays its fraction.
    """
    def meet(state: Column, unit: Column) -> Column:
        a, b = state["open"]["part"], unit["part"]
        total = a + b
        first = F.when(total < 1, unit["luck"] * total < a).otherwise(unit["luck"] * (2 - total) < 1 - b)
        won, lost = (F.when(first, x).otherwise(y) for x, y in ((state["open"], unit), (unit, state["open"])))
        # below one: the winner stays open with all of it, the loser is done with none.
        # from one: the winner is done with a whole copy, the loser stays open with the rest.
        done = F.when(total < 1, F.struct(lost["key"].alias("key"), F.lit(0).alias("extra"))).otherwise(
            F.struct(won["key"].alias("key"), F.lit(1).alias("extra")))
        stays = F.when(total < 1, won).otherwise(lost)
        left = F.struct(stays["key"].alias("key"), stays["size"].alias("size"),
                        F.when(total < 1, total).otherwise(total - 1).alias("part"), stays["luck"].alias("luck"))
        return F.struct(left.alias("open"), F.concat(state["done"], F.array(done)).alias("done"))

    start = F.struct(F.element_at(units, 1).alias("open"),
                     F.array().cast("array<struct<key:bigint,extra:int>>").alias("done"))
    return F.aggregate(F.slice(units, 2, 2_000_000_000), start, meet)


def _luck(key: Column, seed: int, level: int) -> Column:
    return (F.xxhash64(key, F.lit(seed), F.lit(level)).cast("double") / float(1 << 64)) + 0.5


def rounded_copies(units: DataFrame, seed: int = 0) -> DataFrame:
    """Whole copies for units with a fraction ``part`` of one: columns ``key, extra``.

    ``units`` has columns ``source, key, size, part``; keys are distinct.  Units are
    sorted by size where they meet, so that the exchange moves few words.
    """
    done, level = [], 0
    units = reliable_checkpoint(units.where("part > 0 and part < 1"))
    done.append(units.sparkSession.createDataFrame([], "key long, extra int"))
    while True:
        counts = units.groupBy(F.col("source").alias("counted")).agg(F.count("*").alias("n"))
        largest = counts.agg(F.max("n")).first()[0]
        if not largest:
            break
        groups = F.ceil(F.col("n") / GROUP)
        dealt = (units.join(counts, F.col("source").eqNullSafe(F.col("counted")))
                 .withColumn("group", F.pmod(F.xxhash64("key", F.lit(seed), F.lit(-level - 1)), groups))
                 .withColumn("luck", _luck(F.col("key"), seed, level)))
        met = (dealt.groupBy("source", "group")
               .agg(F.array_sort(F.collect_list(F.struct((-F.col("size")).alias("size"), "key", "part", "luck")))
                    .alias("units"))
               .select("source", _exchange(F.transform("units", lambda u: F.struct(
                   u["key"].alias("key"), u["size"].alias("size"), u["part"].alias("part"),
                   u["luck"].alias("luck")))).alias("met")))
        met = reliable_checkpoint(met)
        done.append(met.select(F.explode("met.done").alias("d")).select("d.key", "d.extra"))
        units = met.select("source", "met.open.key", (-F.col("met.open.size")).alias("size"), "met.open.part")
        if largest <= GROUP:  # every source was one group: a last fraction each
            done.append(units.select("key", (_luck(F.col("key"), seed, -1) < F.col("part")).cast("int").alias("extra")))
            break
        whole = (F.col("part") <= 1e-9) | (F.col("part") >= 1 - 1e-9)
        done.append(units.where(whole).select("key", F.round("part").cast("int").alias("extra")))
        units = units.where(~whole)
        level += 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null counts as empty."""
    bare = F.ltrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.length(F.regexp_replace(bare, r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "w")).cast("long")


def mix(docs: DataFrame, keys: list[str], text: str = "text", source: str = "source", *,
        weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, most: float = 2.0,
        seed: int = 0) -> DataFrame:
    """How often to take each document: columns of ``keys``, ``mix_key``, ``source``,
    ``size``, ``source_size``, ``target`` and ``copies``.

    Documents with equal keys, source and text count as one unit of their joint
    size, so they all get the same number of copies.  A document without words is
    never taken.  The result depends on the rows and the seed only, not on how
    they are partitioned.
    """
    sizes = reliable_checkpoint(docs.select(
        *keys, F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        mix_key(keys, text, source).alias("mix_key")))
    due = quotas(sizes, weights, budget, most)
    rate = due.select(F.col("source").alias("rated"), "source_size", "target",
                      (F.col("target") / F.greatest("source_size", F.lit(1))).alias("rate"))
    units = (sizes.where("size > 0").groupBy("source", F.col("mix_key").alias("key")).agg(F.sum("size").alias("size"))
             .join(rate, F.col("source").eqNullSafe(F.col("rated")))
             .select("source", "key", "size", (F.col("rate") - F.floor("rate")).alias("part")))
    extra = rounded_copies(units, seed)
    return (sizes.join(rate, F.col("source").eqNullSafe(F.col("rated")))
            .join(extra, F.col("mix_key") == F.col("key"), "left")
            .withColumn("copies", F.when(F.col("size") > 0, F.floor("rate") + F.coalesce("extra", F.lit(0)))
                        .otherwise(0).cast("int"))
            .select(*keys, "mix_key", "source", "size", "source_size", "target", "copies"))


def mix_key(keys: list[str], text: str = "text", source: str = "source") -> Column:
    """Identity of a document for ``mix``: a hash of its keys, source and text."""
    return F.xxhash64(*keys, F.col(source), F.col(text))
