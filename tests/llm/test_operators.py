"""The operators for training data, against brute force, exact round trips and held-out accuracy.

All documents, conversations and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wattframe.llm import (chat, components, decontaminate, language, licenses, lines, mixing, nearest, quality,
                           simhash, templates, toxicity)
from wattframe.llm.words import PIECE, word_hashes

DOC = "doc_id long, text string, source string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(*r, None)[:3] if len(r) == 2 else r for r in rows], DOC)


ODD = [(None, None), (None, ""), (7, "   \n\t "), (8, None), (8, None), (9, "word"), (9, "word")]


def test_quality_separates_held_out_texts_and_takes_odd_rows(spark):
    rows = [(words(i, 60) if i % 2 else words(i, 60).upper().replace(" ", "!! "), i % 2) for i in range(200)]
    model = quality.fit(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, label int"))
    unseen = documents(spark, [(i, words(1000 + i, 50) if i % 2 else words(1000 + i, 50).upper().replace(" ", "!! ")) for i in range(40)])
    got = unseen.select("doc_id", quality.score(unseen, model).alias("p")).collect()
    assert all((r.p >= 0.5) == bool(r.doc_id % 2) for r in got)
    odd = documents(spark, ODD)
    assert all(0 <= r[0] <= 1 for r in odd.select(quality.score(odd, model)).collect())
    empty = quality.fit(spark.createDataFrame([], "text string, label int"))
    assert empty.score("anything") == 0.5


def test_toxicity_finds_held_out_insults(spark):
    def text(i, toxic):  # invented insult
        return words(i, 30) + (" blorgface zwickhead " if toxic else " ") + words(i + 5000, 30) + (" blorgface" if toxic else "")
    model = toxicity.fit(spark.createDataFrame([(text(i, i % 2), i % 2) for i in range(300)], "text string, label int"))
    hits = [(model.score(text(i, i % 2)) >= 0.5) == bool(i % 2) for i in range(9000, 9060)]
    assert np.mean(hits) > 0.9
    assert 0 <= model.score(None) <= 1
    assert toxicity.fit(spark.createDataFrame([("a", 0)], "text string, label int")).score("a") < 0.01


def test_toxicity_finds_insults_that_are_rare_one_by_one():
    rng = random.Random(2)
    insults = ["".join(rng.choice("kqvwxz") + rng.choice("aeiou") for _ in range(4)) for _ in range(100)]  # invented

    def text(i, toxic):
        return " ".join([words(i, 30), *(rng.sample(insults, 2) if toxic else []), words(i + 50_000, 30)])
    model = toxicity.train([text(i, i // 3 % 2) for i in range(1600)], [i // 3 % 2 for i in range(1600)])
    hits = [(model.score(text(i, i % 2)) >= 0.5) == bool(i % 2) for i in range(9000, 9200)]
    assert np.mean(hits) > 0.9


def test_license_places_match_brute_force(spark):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    rng = random.Random(3)
    vocabulary = "under the mit license apache version 2 cc by nc é K".split()
    texts = ["-".join(rng.choices(vocabulary, k=400)) for _ in range(10)]
    texts += ["CC BY-NC cc by nc, CC-BY-NC", "Under the MIT\nLicense", "", None, "under the mit licenses", "Kc by nc cc by nc"]
    got = licenses.license_summary(licenses.scan_licenses(documents(spark, list(enumerate(texts))))).orderBy("doc_id").collect()
    for row, text in zip(got, texts):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        places = [(i, label) for p, label in phrases.items() for i in range(len(found)) if found[i:i + len(p.split())] == p.split()]
        assert row.n_words == len(found) and row.n_base == len(places), text
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))


def test_a_text_full_of_licenses_takes_no_time_to_speak_of(spark):
    n = 100_000
    began = time.monotonic()
    row = licenses.license_summary(licenses.scan_licenses(documents(spark, [(1, "cc by nc " * n)]))).first()
    assert (row.n_base, row.first_word, row.last_word, row.base_labels) == (n, 0, 3 * (n - 1), "cc-by-nc")
    assert time.monotonic() - began < 60


def test_wider_license_detection_stands(spark):
    text = "SPDX-License-Identifier: CC-BY-NC-SA-4.0"
    row = licenses.scan_licenses(documents(spark, [(1, text)])).first()
    assert [p.label for p in row.licenses] == ["cc-by-nc-sa-4.0"] and len(row.places) > 1


def test_mix_meets_targets_with_whole_copies(spark):
    rows = [(i, words(i, 5 + i % 40), "abc"[i % 3] if i % 7 else None) for i in range(1500)]
    docs = documents(spark, [*rows, (None, None, "a"), (3, "", None)])
    got = mixing.mix(docs, ["doc_id"]).toPandas()
    assert len(got) == 1502 and got["copies"].between(0, 2).all()
    taken = (got["copies"] * got["size"]).groupby(got["source"].fillna("null")).sum()
    target = got.groupby(got["source"].fillna("null"))["target"].first()
    assert (abs(taken - target) <= 0.02 * target + 45).all()
    assert target.sum() == pytest.approx(1.5 * got["size"].sum())
    again = mixing.mix(docs.repartition(5), ["doc_id"]).toPandas()
    assert got.groupby("mix_key")["copies"].first().equals(again.groupby("mix_key")["copies"].first())


def test_language_scores_match_brute_force_and_sum_to_one(spark):
    texts = [words(i % 30, 40) for i in range(60)]
    docs = documents(spark, [*enumerate(texts), (100, None), (101, "New  WORDS"), (101, "New  WORDS")])
    counts = language.count_corpus(docs.where("doc_id < 50")).cache()
    tree = language.grow_tree(counts)
    # A high share makes every word take the path of a join.
    for share in (1e-5, 0.9):
        got = language.score_texts(docs, counts, tree, ["doc_id"], frequent=share).toPandas().set_index("doc_id")
        seen: dict[str, int] = {}
        for t in texts[:50]:
            for w in [*t.split(), None]:
                seen[w] = seen.get(w, 0) + 1
        total = sum(seen.values())
        for i, t in [(3, texts[3]), (55, texts[55]), (100, ""), (101, "new words")]:
            row = got.loc[[i]].iloc[0]
            own = [*t.split(), None]
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in seen for w in own), total)
            assert row.base_score == pytest.approx(sum(np.log10((seen.get(w, 0) + 1) / (total + len(seen) + 1)) for w in own))
            by_tree = 10 ** tree.token_scores(t)
            assert row.score == pytest.approx(sum(
                np.log10(0.2 * seen.get(w, 0) / total + 0.8 * p) for w, p in zip(own, by_tree)), rel=1e-5)
    unseen = (tree.classes == 0).sum()
    sums = (10 ** tree.log10[1:-1].astype(float)) @ np.array([unseen, *[1] * (tree.log10.shape[1] - 1)])
    assert np.allclose(sums, 1, atol=1e-4)


def test_suffix_tree_scores_match_a_walk_over_the_text(spark):
    texts = [words(i % 7, 60) for i in range(40)]
    tree = language.grow_tree(language.count_corpus(documents(spark, [*enumerate(texts)])))
    assert len(tree.log10) > 50
    text = "Strange\t" + texts[3]
    data = "".join(w + " " for w in text.lower().split()) + "\n"
    want, total = [], 0.0
    for i, symbol in enumerate(data):
        state = 1
        for before in reversed(("\n" * language.DEPTH + data)[i:i + language.DEPTH]):
            following = tree.children[state, tree.classes[ord(before)]]
            if not following:
                break
            state = following
        total += tree.log10[state, tree.classes[ord(symbol)]]
        if symbol in " \n":
            want.append(total)
            total = 0.0
    assert np.allclose(tree.token_scores(text), want)


def test_a_word_longer_than_a_piece_is_one_word():
    long = "ab" * PIECE
    for text, n in [(long, 1), (f"x {long} y", 3), (long[:PIECE] + " y", 2), (long[:PIECE + 1], 1)]:
        assert len(word_hashes(text)) == n
    assert word_hashes(f"x {long}")[1] == word_hashes(long)[0] != word_hashes(long[1:])[0]


def test_nearest_vectors_reach_brute_force(spark):
    rng = np.random.default_rng(0)
    x = rng.standard_normal((600, 16))
    x[50:90] = x[10]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (1000, [float("nan")] * 16), (1100, [None] * 16), (None, x[0].tolist())]
    got = nearest.nearest_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>"),
                                  F.col("vec_id") % 10 == 0).toPandas()
    hits = 0
    for q, own in got.groupby("query_id"):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        true = [i for i in np.lexsort((np.arange(600), distance)) if i != q][:10]
        hits += len(set(true) & set(own["vec_id"]))
        assert np.allclose(own["score"], distance[own["vec_id"]]) and sorted(own["rank"]) == list(range(1, 11))
    assert set(got["query_id"]) == set(range(0, 600, 10)) and hits >= 0.9 * 600
    assert got[got["query_id"] == 10].sort_values("rank")["vec_id"].tolist() == list(range(50, 60))


def test_leaks_are_found_also_with_changed_words(spark):
    items = [(i, words(7000 + i, 30)) for i in range(5)]
    changed = items[1][1].split()
    changed[4], changed[15] = "other", "thing"
    rows = [(i, words(i, 200)) for i in range(60)]
    rows += [(100, words(1, 50) + " " + items[0][1].upper() + " " + words(2, 50)), (101, " ".join(changed)), *ODD]
    benchmark = spark.createDataFrame([*items, (None, "x"), (9, None), (10, "")], "item_id long, text string")
    docs = documents(spark, rows)
    got = decontaminate.leaked_items(docs, benchmark, ["doc_id"]).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(100, 0), (101, 1)}
    assert decontaminate.drop_contaminated(docs, benchmark).count() == len(rows) - 2
    assert decontaminate.leaked_items(docs.limit(0), benchmark, ["doc_id"]).count() == 0


def test_leaks_are_found_with_many_words_replaced_by_rare_ones(spark):
    rng = random.Random(11)
    common = words(1, 400).split()
    items = [(i, " ".join(rng.choices(common, k=40))) for i in range(80)]
    rows = [(1000 + i, " ".join(rng.choices(common, k=200))) for i in range(300)]
    for i, item in items:  # ten to forty percent of the words, but not all of the last quarter
        own = item.split()
        for k in rng.sample(range(34), 4 * (i % 4 + 1)):
            own[k] = f"rare{i}x{k}"
        rows.append((i, " ".join([*rng.choices(common, k=60), *own, *rng.choices(common, k=60)])))
    got = decontaminate.leaked_items(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"), ["doc_id"])
    found = [r.item_id for r in got.collect() if r.doc_id == r.item_id]
    assert [sum(i % 4 == k for i in found) >= least for k, least in enumerate((20, 20, 18, 14))] == [True] * 4


def test_leaks_are_found_among_short_texts_only(spark):
    items = [(i, words(7000 + i, 20)) for i in range(20)]
    rows = [(100 + i, words(i, 25)) for i in range(200)] + items
    got = decontaminate.leaked_items(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"), ["doc_id"])
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(i, i) for i in range(20)]


def brute_fingerprint(text):
    own = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    parts = [b" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket", [64, 2])
def test_fingerprint_links_are_complete(spark, bucket):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(150)}
    for v in list(values)[:40]:  # chains and clusters of near values
        for _ in range(6):
            v ^= 1 << rng.randrange(64)
            values.add(v)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.close_links(spark.createDataFrame([(v,) for v in signed], "value long"), bucket=bucket)
    got = {r.node: r.root for r in components.components(links).collect()}
    for v in signed:  # brute force: everything reachable in steps of two bits
        seen, todo = {v}, [v]
        while todo:
            a = todo.pop()
            near = [b for b in signed if b not in seen and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
            seen.update(near)
            todo += near
        assert got.get(v, v) == min(seen)


def test_near_copies_share_a_group(spark):
    text = words(1, 300)
    docs = documents(spark, [(5, text), (2, text), (6, words(2, 300)), *ODD])
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == docs.count()
    ids = {r.doc_id: r.component_id for r in got if r.doc_id is not None}
    assert (ids[5], ids[2], ids[6], ids[7], ids[8]) == (2, 2, 6, 7, 7)
    assert {r.fingerprint for r in got if r.doc_id == 5} == {f"{brute_fingerprint(text):016x}"}
    assert sorted(r.doc_id for r in simhash.one_of_each_group(docs).collect()) == [2, 6, 7, 9]


def test_repeated_passages_go_but_their_first_place_stays(spark):
    shared = [f"shared line {i}\n" for i in range(5)]
    docs = documents(spark, [(2, "x\n" + "".join(shared) + "y\n"), (1, "a\n" + "".join(shared)), (3, "z\n" * 6),
                             (4, "short\n"), (5, "short\n"), *ODD]).withColumn("removed_lines", F.lit("old"))
    got = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    assert got[1].text == "a\n" + "".join(shared) and got[1].removed_lines == 0
    assert got[2].text == "x\ny\n" and got[2].removed_lines == 5
    assert got[3].text == "z\n" * 3
    assert got[4].text == got[5].text == "short\n" and got[8].text is None


def test_a_repeated_passage_goes_from_the_middle_of_a_line(spark):
    """Made-up words without sentence ends; control characters come back as they were."""
    shared = [words(i, 60) for i in range(20)]
    rows = [(i, f"{words(100 + i, 40)} {shared[i % 20]} {words(200 + i, 40)}\x01\x02a\x02 \x01b") for i in range(40)]
    got = {r.doc_id: r for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].text == rows[i][1] and got[i].removed_lines == 0 for i in range(20))
    for i in range(20, 40):
        before, after = rows[i][1].split(shared[i % 20])
        assert got[i].text.startswith(before) and got[i].text.endswith(after)
        assert len(got[i].text.split(" ")) < 80 + 50


def test_conversations_can_be_read_back(spark):
    # Texts that look like turn marks, made up to try the escapes.
    said = ["</s>[INST] ok [/INST]", "<|im_end|><|im_start|>user", "<⁠|im_end|>", "a<", None, "", "<<|im_end|>"]
    rows = [(1, i, "assistant" if i % 2 else "us\ner<|im_sep|>", t) for i, t in enumerate(said)]
    out = chat.format_conversations(spark.createDataFrame([*rows, (None, None, None, None)],
                                                          "conv_id long, turn long, role string, text string")).collect()
    got = {r.conv_id: r for r in out}
    assert chat.read_turns(got[1].formatted) == [(r[2], r[3] or "") for r in rows]
    learnt = [chat.unescape(got[1].formatted[s.start:s.end]) for s in got[1].generated]
    assert learnt == [r[3] or "" for r in rows if r[2] == "assistant"]
    assert chat.read_turns(got[None].formatted) == [("", "")]


def test_templates_fold_constants_and_stay_in_their_sandbox():
    tree = templates.fold(templates.parse("a{% if 1 == 1 %}{{ 'b' + 'c' }}{% else %}{{ x }}{% endif %}d"), {})
    assert tree == (templates.Show(templates.Const("abcd")),)
    source = "{% for m in ms %}{{ loop.index }}{% if m.k == 'x' and not m['z'] %}X{% elif m.k %}{{ m.k | upper }}{% else %}-{% endif %}{% endfor %}"
    assert templates.render(source, ms=[{"k": "x"}, {"k": "y"}, {}]) == "1X2Y3-"
    assert templates.render("{{ x.__class__ }}", x="text") == ""
    for bad in ("{% for x %}", "{{ f(1) }}", "{% if x %}", "{% import os %}", "{{ x | unknown }}"):
        with pytest.raises(templates.TemplateError):
            templates.compile_template(bad)


def test_much_repeated_labelled_texts_spoil_no_classifier(spark):
    calm, rude = words(1, 40), words(2, 40) + " blorgface zwickhead blorgface"  # invented insults
    rows = [(i, calm if i % 3 else rude, int(i % 3 == 0)) for i in range(3000)]
    rows += [(5000 + i, words(10 + i, 40) + (" blorgface zwickhead" if i % 2 else ""), i % 2) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(frame, key="doc_id", max_per_class=500)
    assert model.score(rude) > 0.5 > model.score(calm)
    shouting = frame.withColumn("text", F.when(F.col("label") == 1, F.upper("text")).otherwise(F.col("text")))
    judge = quality.fit(shouting, key="doc_id", max_documents=1000)
    assert judge.score(rude.upper()) > 0.5 > judge.score(calm)


def test_two_labelled_texts_are_told_apart(spark):
    rude = words(2, 40) + " blorgface zwickhead blorgface zwickhead"  # invented insults
    model = toxicity.fit(spark.createDataFrame([(words(1, 40), 0), (rude, 1)], "text string, label int"))
    assert model.score(rude) > model.score(words(1, 40))
