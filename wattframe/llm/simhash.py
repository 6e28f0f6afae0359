"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are compared by the general pigeonhole principle: the bits are cut
into groups, bits that tend to agree in the same group, and each group gets its
own allowance of differing bits.  If the allowances are chosen so that they sum
to one less than needed per group, two close fingerprints must agree within the
allowance of some group.  Dynamic programming picks the allowances that are
expected to bring up the fewest candidates, and each candidate is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.llm.components import components
from wattframe.session import reliable_checkpoint

BITS = 64


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """SimHash of a text's word shingles as an unsigned number; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z as a-z.  A bit is
    set if it is set in more than half of the shingles' XXH64 hashes (seed 42).
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(words_per_shingle, len(words))
    spans = zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), "<u8", len(words) - k + 1)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at:at + (1 << 15)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, words_per_shingle: int = 3) -> Column:
    """``fingerprint`` of each text as a signed 64-bit number with the same bits."""
    @F.pandas_udf("long")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            values = np.array([fingerprint(t, words_per_shingle) for t in batch], np.uint64)
            yield pd.Series(values.view(np.int64))

    return signed(text)


def _correlated_groups(bits: np.ndarray, n: int) -> list[list[int]]:
    """Deal the columns of ``bits`` to ``n`` groups of about equal size, related ones together."""
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
    related = np.abs(centred.T @ centred / np.outer(spread, spread))
    free, groups = list(range(bits.shape[1])), []
    for k in range(n):
        size = len(free) // (n - k)
        group = [free.pop(0)]
        while len(group) < size:
            best = max(free, key=lambda b: (related[b, group].sum(), -b))
            group.append(best)
            free.remove(best)
        groups.append(sorted(group))
    return groups


def _allowances(costs: list[dict[int, float]], total: int) -> tuple[float, list[int]]:
    """Allowance for each group, summing to ``total``, at the least cost."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for allowed, more in options.items():
                key, found = spent + allowed, (cost + more, [*chosen, allowed])
                if key not in step or found < step[key]:
                    step[key] = found
        best = step
    return best[total]


def probe_masks(sample: np.ndarray, documents: int, distance: int) -> list[int]:
    """Bit masks such that fingerprints within ``distance`` agree under at least one.

    ``sample`` holds some of the ``documents`` distinct fingerprints.  An allowance
    of t for a group is probed by leaving out each choice of t of its bits; a group
    with allowance -1 is not probed.
    """
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    pairs = sample[:, None] ^ sample[None, :]
    pairs = pairs[np.triu_indices(len(sample), 1)]
    plans = []
    for n in range(1, distance + 3):
        groups = _correlated_groups(bits, n)
        costs = []
        for group in groups:
            mask = np.uint64(sum(1 << b for b in group))
            apart = np.bitwise_count(pairs & mask)
            options = {-1: 0.0}
            for allowed in range(distance + 1):
                chance = sum(comb(len(group), k) for k in range(allowed + 1)) / 2 ** len(group)
                seen = float((apart <= allowed).mean()) if len(pairs) else 0.0
                options[allowed] = documents * comb(len(group), allowed) + max(chance, seen) * documents ** 2 / 2
            costs.append(options)
        cost, chosen = _allowances(costs, distance - n + 1)
        plans.append((cost, [sum(1 << b for b in group if b not in left_out)
                             for group, allowed in zip(groups, chosen) if allowed >= 0
                             for left_out in combinations(group, allowed)]))
    return min(plans)[1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask


def _meeting_points(value: Column, distance: int) -> Column:
    """Keys that two values share exactly if they are within ``distance`` bits."""
    if distance == 0:
        return F.array(F.struct(F.lit(-1).alias("bit"), value.alias("value")))
    bits = F.sequence(F.lit(0), F.lit(BITS - 1))

    def one(b: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), b)

    if distance == 1:  # equal but for one bit
        return F.transform(bits, lambda b: F.struct(b.alias("bit"), value.bitwiseAND(F.bitwise_not(one(b))).alias("value")))
    if distance == 2:  # both one bit from the same value
        flipped = F.transform(bits, lambda b: F.struct(F.lit(-1).alias("bit"), value.bitwiseXOR(one(b)).alias("value")))
        return F.concat(flipped, F.array(F.struct(F.lit(-1).alias("bit"), value.alias("value"))))
    raise ValueError("fingerprints can be linked at a distance of 0, 1 or 2 bits")


def close_links(values: DataFrame, distance: int = 2, *, sample: int = 2_048, bucket: int = 64) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``value`` within ``distance`` bits.

    Buckets of up to ``bucket`` values are compared pair by pair.  In larger ones
    each value is linked to the smallest one it shares a meeting point with, which
    connects the same values with links in proportion to their number.
    """
    total = values.count()
    # A bounded sample, to estimate how often candidates come up.
    some = values.orderBy(F.xxhash64("value"), "value").limit(sample).toPandas()["value"].to_numpy(np.int64).view(np.uint64)
    masks = probe_masks(some, total, distance) if len(some) else []
    probes = values.select("value", F.explode(F.array(*(
        F.struct(F.lit(i).alias("mask"), F.col("value").bitwiseAND(F.lit(_signed(m)).cast("long")).alias("key"))
        for i, m in enumerate(masks or [0])))).alias("probe")).select("value", "probe.mask", "probe.key")
    sizes = probes.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    met = reliable_checkpoint(probes.join(sizes, ["mask", "key"]))
    small = met.where(F.col("n") <= bucket)
    a, b = (small.select("mask", "key", F.col("value").alias(c)) for c in "ab")
    pairs = a.join(b, ["mask", "key"]).where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
    large = (met.where(F.col("n") > bucket).select("value").distinct()
             .select("value", F.explode(_meeting_points(F.col("value"), distance)).alias("point")))
    centres = (large.groupBy("point").agg(F.min("value").alias("a"), F.max("value").alias("last"))
               .where("a != last").select("point", "a"))
    stars = large.join(centres, "point").where("value != a").select("a", F.col("value").alias("b"))
    return pairs.select("a", "b").unionByName(stars).distinct()


def near_duplicate_groups(docs: DataFrame, text: str = "text", order: str = "doc_id", *,
                          words_per_shingle: int = 3, distance: int = 2) -> DataFrame:
    """``order``, ``row_key``, ``fingerprint`` (hex) and ``component_id`` of each document.

    ``component_id`` is the smallest ``order`` that can be reached over links of at
    most ``distance`` differing bits; null only if no document of the group has one.
    Null and empty texts have fingerprint zero and are linked like any other.
    """
    prints = reliable_checkpoint(docs.select(
        F.col(order).alias("order"), row_key(text, order).alias("row_key"),
        fingerprint_column(F.col(text), words_per_shingle).alias("value")))
    values = reliable_checkpoint(prints.groupBy("value").agg(F.min("order").alias("first")))
    linked = components(close_links(values.select("value"), distance))
    rooted = reliable_checkpoint(values.join(linked, F.col("value") == F.col("node"), "left").select(
        "value", "first", F.coalesce("root", "value").alias("root")))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(named.select("value", "component_id", "root"), "value").select(
        F.col("order").alias(order), "row_key", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"),
        "component_id", F.col("root").alias("group"))


def row_key(text: str, order: str) -> Column:
    """Identity of a document: a hash of its ``order`` and text."""
    return F.xxhash64(F.col(order), F.col(text))


def one_of_each_group(docs: DataFrame, text: str = "text", order: str = "doc_id", **options) -> DataFrame:
    """The documents with only the first of each near-duplicate group, by ``order``, null last."""
    groups = near_duplicate_groups(docs, text, order, **options)
    first = groups.groupBy("group").agg(F.min(F.struct(F.col(order).isNull(), F.col(order), "row_key")).alias("first"))
    keep = first.select(F.col("first.row_key").alias("__kept_key")).distinct()
    return (docs.withColumn("__row_key", row_key(text, order))
            .join(keep, F.col("__row_key") == F.col("__kept_key"))
            .dropDuplicates(["__row_key"]).select(*docs.columns))
