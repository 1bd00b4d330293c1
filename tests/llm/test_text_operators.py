"""Operators on small made-up documents, against plain restatements of what they compute."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pipeworks.llm import (
    decontamination,
    licenses,
    minhash,
    mixing,
    personal_data,
    repeated_passages,
    sharding,
    toxicity,
)

DOCS = "doc_id long, text string, source string, count string, shard string, target int, `_copy` int"


def prose(seed: int, n: int) -> str:
    words = random.Random(seed)
    return " ".join("".join(words.choices("abdeiklmnorstu", k=words.randint(2, 8))) for _ in range(n))


def docs(spark, texts, sources=None):
    """Documents 0, 1, ... with further columns whose names the operators use themselves."""
    sources = sources or ["s"] * len(texts)
    rows = [(i, t, s, "c", "x", 7, 1) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", "   ", "word", "word", prose(1, 30_000), "éè \U0001f389 x", "a" * 5_000]


def test_near_copies_share_a_class(spark):
    base, other = prose(2, 200), prose(3, 200)
    edited = base.replace(base.split()[100], "changed", 1)
    half = " ".join(base.split()[:100]) + " " + prose(4, 100)
    found = minhash.near_duplicates(docs(spark, [base, edited, other, half, base, *ODD]))
    classes = {r.doc_id: r.class_id for r in found.collect()}
    assert [classes[i] for i in range(5)] == [0, 0, 2, 3, 0]
    assert [classes[i] for i in range(5, 13)] == [5, 6, 7, 8, 8, 10, 11, 12]


def test_large_family_of_edited_copies_is_one_class(spark):
    words = prose(5, 150).split()
    copies = [" ".join([*words[:i], "edit", *words[i + 1 :]]) for i in range(0, 150, 2)]
    found = minhash.near_duplicates(docs(spark, [*copies, " ".join(words)]))
    assert {r.class_id for r in found.collect()} == {0}


def test_chain_of_revisions_that_meet_once_is_one_class(spark, monkeypatch):
    monkeypatch.setattr(minhash, "band_keys", lambda sketch: F.array(F.lit(1).cast("long")))
    words, chain = prose(5, 200).split(), []
    for i in range(14):
        words[14 * i + 3] = words[14 * i + 10] = f"edit{i}"
        chain.append(" ".join(words))
    found = minhash.near_duplicates(docs(spark, [*chain, prose(6, 200)]))
    assert [r.class_id for r in found.orderBy("doc_id").collect()] == [0] * 14 + [14]


def test_long_chain_of_revisions_in_a_large_meeting_is_one_class(spark, monkeypatch):
    """Only neighbours in the chain are similar, and few of them share further samples."""
    monkeypatch.setattr(minhash, "band_keys", lambda sketch: F.array(F.lit(1).cast("long")))
    monkeypatch.setattr(minhash, "BLOCK", 9)
    words, chain = prose(5, 200).split(), []
    for i in range(45):
        for j in (3, 7, 10):
            words[14 * (i % 14) + j] = f"edit{i}"
        chain.append(" ".join(words))
    found = minhash.near_duplicates(docs(spark, [*chain, *(prose(100 + i, 200) for i in range(20))]))
    assert [r.class_id for r in found.orderBy("doc_id").collect()] == [0] * 45 + list(range(45, 65))


def test_family_of_texts_that_are_not_similar_enough_makes_no_rows_for_its_pairs(spark, monkeypatch):
    """Every copy shares two thirds of its words with each other one; only two copies are similar."""
    rows, stored = {}, minhash.stored

    def counted(df, name):
        out = stored(df, name)
        rows[name] = max(rows.get(name, 0), out.count())
        return out

    monkeypatch.setattr(minhash, "band_keys", lambda sketch: F.array(F.lit(1).cast("long")))
    monkeypatch.setattr(minhash, "BLOCK", 30)
    monkeypatch.setattr(minhash, "stored", counted)
    common = prose(30, 160)
    copies = [f"{common} {prose(200 + i, 34)}" for i in range(80)]
    copies.append(copies[40] + " " + prose(31, 12))
    found = minhash.near_duplicates(docs(spark, copies))
    assert [r.class_id for r in found.orderBy("doc_id").collect()] == [*range(80), 40]
    assert max(rows.values()) <= 4 * len(copies)


def test_sketches_of_a_pair_are_compared_once(spark, capsys):
    different = spark.createDataFrame([(i, bytearray(64)) for i in range(3)], "doc LONG, sketch BINARY")
    pairs, _ = minhash._candidates(different)
    capsys.readouterr()
    pairs.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(map(tuple, pairs.collect())) == [(0, 1, 64), (0, 2, 64), (1, 2, 64)]


def test_one_of_each_keeps_columns_and_one_of_repeated_rows(spark):
    rows = docs(spark, [prose(6, 50), prose(6, 50), prose(7, 50)])
    kept = minhash.one_of_each(rows.union(rows))
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]
    assert minhash.one_of_each(rows.limit(0)).count() == 0


def test_items_are_found_whole_and_only_there(spark):
    items = [prose(20, 14), prose(21, 59), prose(22, 30), "too short", None]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [
        f"{prose(8, 40)} {items[0].upper()}. {prose(9, 40)} {items[1]}",
        items[2],
        " ".join(items[1].split()[:30]),
        "too short",
        *ODD,
    ]
    indexes = decontamination.item_indexes(table)
    found = docs(spark, texts).select("doc_id", F.explode(decontamination.leaked_items(indexes, F.col("text"))))
    got = {(r.doc_id, r.col.item_id): (r.col.start, round(r.col.similarity, 6)) for r in found.collect()}
    assert got == {(0, 0): (40, 1.0), (0, 1): (94, 1.0), (1, 2): (0, 1.0)}
    none = decontamination.leaked_items(decontamination.item_indexes(table.limit(0)), F.col("text"))
    assert docs(spark, texts).where(F.size(none) > 0).count() == 0


def test_short_items_are_found_as_whole_phrases(spark):
    items = ["Yes!", "of the", "the old mill", "", "...", None, "of THE", "one two three four five", "on the old mill"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = ["On the old mill, of the; of the", "yesterday of", "the old-mill yes", "the old", "two three four five", *ODD]
    phrases = decontamination.short_items(table)
    found = docs(spark, texts).select("doc_id", F.explode(decontamination.held_phrases(phrases, F.col("text"))).alias("x"))
    got = sorted((r.doc_id, r.x.item_id, r.x.start, r.x.n_words) for r in found.collect())

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    want = []
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            w, own = words(text), words(item)
            at = [k for k in range(len(w)) if own and len(own) < 5 and w[k : k + len(own)] == own]
            want += [(d, i, at[0], len(own))] if at else []
    assert got == sorted(want) and len(want) == 6
    none = decontamination.held_phrases(decontamination.short_items(table.limit(0)), F.col("text"))
    assert docs(spark, texts).where(F.size(none) > 0).count() == 0


def test_every_fingerprint_within_the_radius_is_filed():
    import numpy as np

    rng = np.random.default_rng(1)
    prints = rng.integers(0, 256, (40, 8), np.uint8)
    index = decontamination.ItemIndex(
        np.arange(40), np.full(40, 20), [], np.zeros(1), np.zeros(1), prints, 1.0, (np.zeros(0), np.zeros(0))
    )
    items, filed = index.table(20)
    flips = np.zeros((500, 64), np.uint8)
    for row in flips:
        row[rng.choice(64, decontamination.RADIUS, replace=False)] = 1
    of = rng.integers(0, 40, 500)
    queries = prints[of] ^ np.packbits(flips, axis=1)
    hit = np.zeros(500, bool)
    for block in range(8):
        hit |= filed[block][queries[:, block], of]
    assert hit.all()


def test_mixture_meets_targets_and_repeats(spark):
    texts = [prose(i, 5 + i % 40) for i in range(300)] + [None, ""]
    sources = [["a", "b", None][i % 3] if i % 7 else "a" for i in range(302)]
    rows = docs(spark, texts, sources)
    plan = mixing.mixing_plan(rows)
    taken = mixing.mixture(rows, plan)
    assert taken.columns == rows.columns
    got = Counter()
    for r in taken.collect():
        got[r.source] += len((r.text or "").split())
    total = sum(len((t or "").split()) for t in texts)
    targets = {r.source: r.target for r in plan.collect()}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert all(abs(got[s] - t) <= 5 for s, t in targets.items())
    assert sorted(r.doc_id for r in taken.collect()) == sorted(r.doc_id for r in mixing.mixture(rows, plan).collect())
    assert mixing.mixture(rows.limit(0), mixing.mixing_plan(rows.limit(0))).count() == 0


def test_documents_with_higher_odds_are_taken_more_often(spark):
    rows = docs(spark, [prose(i, 20) for i in range(2000)], ["a" if i % 4 else "b" for i in range(2000)])
    odds = F.when(F.col("doc_id") < 1000, 4.0).otherwise(1.0)
    plan = mixing.mixing_plan(rows, (1, 1), 0.5, 1.0, odds)
    taken = [r.doc_id for r in mixing.mixture(rows, plan, odds).where("source = 'a'").collect()]
    # 500 of 1,500: with odds of 4 to 1, the preferred half holds about 72% of them.
    assert len(taken) == len(set(taken)) == 500
    assert 0.68 < sum(i < 1000 for i in taken) / 500 < 0.82


def test_targets_stop_at_their_limit_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2.0).collect()}
    assert got == {"a": 20, "b": pytest.approx(2995 / 3), "c": pytest.approx(2 * 2995 / 3), None: 0}


def test_another_shard_only_takes_rows_for_itself(spark):
    keys = spark.range(3000).union(spark.createDataFrame([(None,)], "id long"))
    wide = [sharding.jump_hash(F.col("id"), n).alias(f"n{n}") for n in (1, 7, 8, 200, 201)]
    rows = keys.select(*wide).collect()
    assert {r.n1 for r in rows} == {0}
    assert all(r.n8 in (r.n7, 7) and r.n201 in (r.n200, 200) for r in rows)
    sizes = Counter(r.n8 for r in rows)
    assert len(sizes) == 8 and max(sizes.values()) < 1.3 * 3000 / 8


def test_slots_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_PIECE", 3)
    rows = docs(spark, [*ODD, *map(str, range(80))])
    out = sharding.shard_rows(rows.union(rows.limit(5)), "doc_id", 4).collect()
    for shard in range(4):
        slots = sorted(r.slot for r in out if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len(out) == 93


def test_repeats_go_byte_by_byte(spark, monkeypatch):
    a, b = prose(30, 160), prose(31, 120)
    texts = [a, a[100:420] + b[:50], b, b[3:202], b[3:203], a[600:850] * 2, "é" * 99, "é" * 101, a, *ODD[:5], "ab" * 300]
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 200] for t in data for i in range(len(t) - 199))
    expected = {}
    for k, t in enumerate(data):
        gone = {j for i in range(len(t) - 199) if seen[t[i : i + 200]] > 1 for j in range(i, i + 200)}
        spans = sum(j - 1 not in gone for j in gone)
        kept = bytes(c for j, c in enumerate(t) if j not in gone)
        expected[k] = (len(t), len(gone), spans, hashlib.sha256(kept).digest())
    for members in (1_000, 2):
        monkeypatch.setattr(repeated_passages, "BUCKET_ROWS", members)
        out = repeated_passages.without_repeats(docs(spark, texts)).collect()
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).digest()) for r in out}
        assert got == expected
    assert repeated_passages.without_repeats(docs(spark, texts).limit(0)).count() == 0


def test_toxicity_learns_words_and_scores_odd_texts(spark):
    texts = [prose(i, 40) + (" you grumblefitz" if i % 4 == 0 else "") for i in range(400)] + ODD
    rows = docs(spark, texts)
    labels = [(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (3, None)]
    model = toxicity.train_toxicity(rows, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = rows.select("doc_id", toxicity.toxicity_score(model, F.col("text")).alias("s")).collect()
    score = {r.doc_id: r.s for r in scored}
    assert min(score[i] for i in range(200, 400, 4)) > max(score[i] for i in range(200, 400) if i % 4)
    assert all(0 <= s <= 1 for s in score.values()) and len(score) == 408
    untaught = toxicity.train_toxicity(rows, spark.createDataFrame([], "doc_id long, toxic int"))
    assert rows.where(toxicity.toxicity_score(untaught, F.col("text")) >= 0.3).count() == 0


def test_toxicity_learns_words_that_few_texts_have(spark):
    texts = [prose(i, 40) + (" you grumblefitz" if i % 8 == 0 else "") for i in range(200)]
    rows = docs(spark, texts)
    labels = [(i, int(i % 8 == 0)) for i in range(120)]
    model = toxicity.train_toxicity(rows, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = rows.select("doc_id", toxicity.toxicity_score(model, F.col("text")).alias("s")).collect()
    score = {r.doc_id: r.s for r in scored}
    assert min(score[i] for i in range(120, 200, 8)) > max(score[i] for i in range(120, 200) if i % 8)


def test_license_statements(spark):
    texts = [
        "Licensed under the GNU General Public License, version 3 or later.",
        "CC BY-NC 4.0; all  rights\nreserved. Cc-By!",
        "SPDX-License-Identifier: BSD-3-Clause-Clear",
        "accby general public licenses",
        *ODD,
        "CC BY-NC-SA, or cc by nd 3.0",
    ]
    found = docs(spark, texts).select("doc_id", licenses.license_scan(F.col("text")).alias("f"))
    got = {r.doc_id: r.f for r in found.collect()}
    assert got[0].labels == "gpl,gpl-3.0-or-later" and (got[0].n_base, got[0].first_word) == (1, 4)
    assert got[1].labels == "cc-by,cc-by-nc-4.0,reserved"
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].n_words) == (3, 0, 8, 10)
    assert got[2].labels == "bsd-3-clause-clear" and got[2].base_labels == ""
    assert all(got[i].labels == "" and got[i].first_word is None for i in range(3, 12))
    assert got[12].labels == "cc-by,cc-by-nc-sa,cc-by-nd-3.0"


# Addresses and numbers made up for the test.
PERSONAL = [
    "a@b.com_x@c.org 1.2.3.4.5 \U0001f389 x@y 256.1.1.1 0001.2.3.255",
    "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "+1 (415) 555-2671. +12 +1234567",
    "9" * 30 + " " + "1 " * 40,
    "x" * 100_000 + "@",
]


def test_personal_data_places(spark):
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([\x20-]?[0-9])+"),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ]

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        doubled = sum(d if i % 2 == 0 else (2 * d - 9 * (d > 4)) for i, d in enumerate(reversed(digits)))
        return {
            "email": True,
            "ip": kind != "ip" or all(int(x) <= 255 for x in value.split(".")),
            "card": 16 <= len(digits) <= 19 and doubled % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }[kind]

    texts = [*PERSONAL[:4], *ODD]
    out = personal_data.find_personal_data(docs(spark, texts)).collect()
    got = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in out}
    for i, text in enumerate(texts):
        found = [(k, m) for k, p in rules for m in re.finditer(p, text or "") if valid(k, m[0])]
        assert got[i] == [(k, m.start(), m.end()) for k, m in found]
    assert docs(spark, PERSONAL[4:]).select(F.size(personal_data.personal_spans(F.col("text")))).first()[0] == 0


def test_words_that_disclose_an_address_are_removed(spark):
    texts = [f"{prose(i, 30)} ask Zebulon at zeb@mail.example.com now {prose(i + 500, 5)}" for i in range(3)]
    texts += [f"{prose(i, 30)} ask them now" for i in range(1_000, 1_400)]
    out = personal_data.find_personal_data(docs(spark, texts))
    clean = personal_data.sanitised(F.col("text"), F.col("spans"), F.col("terms"))
    got = {r[0]: r[1] for r in out.select("doc_id", clean).collect()}
    assert all("ask  at" in got[i] or "ask   <email> now" in got[i] for i in range(3))
    assert all("<email>" in got[i] and "Zebulon" not in got[i] for i in range(3))
    assert all(got[i] == texts[i] for i in range(3, 403))


def test_words_disclose_a_mail_domain_wherever_they_stand(spark):
    # The company and its addresses are made up for the test.
    texts = [f"Quillonex {prose(i, 30)} write to p{i}@quillonex.example.com {prose(i + 500, 5)}" for i in range(5)]
    texts += [f"{prose(5, 30)} QUILLONEX, that is", f"p9@other.example.com {prose(6, 30)} write to"]
    texts += [f"{prose(i, 30)} write to" for i in range(1_000, 1_600)]
    out = personal_data.find_personal_data(docs(spark, texts)).where("doc_id < 7 OR size(terms) > 0")
    got = {r.doc_id: [(t.start, t.stop) for t in r.terms] for r in out.collect()}
    at = texts[5].index("QUILLONEX")
    assert got == {**{i: [(0, 9)] for i in range(5)}, 5: [(at, at + 9)], 6: []}
