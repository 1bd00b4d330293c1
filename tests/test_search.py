"""Search checked against a plain-Python re-computation of chunks, vectors and scores."""

import datetime as dt
import math
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pipeworks.functions.text import bucket_of
from pipeworks.operators import search as X
from pipeworks.plans import search


def _latest_docs(sf):
    rows = pq.read_table(f"{sf}/kb_docs.parquet").to_pylist()
    latest = {}
    for r in rows:
        f = r["filename"]
        if not (f.endswith(".md") or f.endswith(".txt")):
            continue
        if f not in latest or r["modified_at"] > latest[f]["modified_at"]:
            latest[f] = r
    return latest


def _chunks(text, size=400, step=340):
    w = text.split()
    return [" ".join(w[i:i + size]) for i in range(0, len(w), step)]


def _vec(text):
    return Counter(bucket_of(t) for t in re.findall(r"[^\W]{2,}", text.lower()))


@pytest.fixture(scope="module")
def expected(sf001):
    chunks = {(f, i): c for f, d in _latest_docs(sf001).items() for i, c in enumerate(_chunks(d["text"]))}
    vecs = {k: _vec(c) for k, c in chunks.items()}
    return chunks, vecs


def test_chunks_match(spark, sf001, expected):
    chunks, _ = expected
    got = {(r.filename, r.chunk_index): r.text for r in search.chunk_documents(spark, sf001).collect()}
    assert got == chunks


def test_vectors_match(spark, sf001, expected):
    _, vecs = expected
    got = {}
    for r in search.hash_term_vectors(spark, sf001).collect():
        got.setdefault((r.filename, r.chunk_index), Counter())[r.bucket] = r.tf
    assert got == {k: v for k, v in vecs.items() if v}


def test_top_k_matches_brute_force(spark, sf001, expected):
    chunks, vecs = expected
    queries = pq.read_table(f"{sf001}/search_requests.parquet").to_pylist()
    got = {}
    for r in search.cosine_search_topk(spark, sf001).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.filename, r.chunk_index, r.score, r.snippet))
    for q in queries:
        qv = _vec(q["query_text"])
        qn = math.sqrt(sum(v * v for v in qv.values()))
        scored = []
        for k, dv in vecs.items():
            dn = math.sqrt(sum(v * v for v in dv.values())) + 1e-9
            dot = sum(qv[b] * dv.get(b, 0) for b in qv)
            scored.append((-round(dot / ((qn + 1e-9) * dn), 12), k))
        want = [k for _, k in sorted(scored)[:5]]
        have = sorted(got[q["query_id"]])
        assert [(f, i) for _, f, i, _, _ in have] == want
        assert all(s == chunks[(f, i)][:600] for _, f, i, _, s in have)


def test_chunk_counts_and_empty_text(spark):
    docs = spark.createDataFrame([(f"d{n}", " ".join(["w"] * n)) for n in [0, 340, 341, 400, 681]] +
                                 [("nbsp", "a b　c\td")], "filename STRING, text STRING")
    counts = {}
    for r in X.chunk_documents(docs).collect():
        counts[r.filename] = counts.get(r.filename, 0) + 1
    assert counts == {"d340": 1, "d341": 2, "d400": 2, "d681": 3, "nbsp": 1}
    (nb,) = [r for r in X.chunk_documents(docs).collect() if r.filename == "nbsp"]
    assert nb.n_words == 4 and nb.text == "a b c d"


def test_a_text_is_split_into_words_once(spark, capsys):
    """Not once per chunk: that would take time with the square of a text's length."""
    docs = spark.createDataFrame([("long", "w " * 2000)], "filename STRING, text STRING")
    X.chunk_documents(docs).explain(True)
    physical = capsys.readouterr().out.split("== Physical Plan ==")[1]
    assert physical.count("regexp_extract_all(") == 1


def test_rebuild_changes_nothing(spark, sf001, tmp_out):
    first = search.build_vector_index(spark, sf001, tmp_out).collect()
    again = search.build_vector_index(spark, sf001, tmp_out).collect()
    assert sorted(first) == sorted(again)
    reg = search.register_documents(spark, sf001, tmp_out)
    assert reg.count() == reg.select("doc_id").distinct().count() == len(_latest_docs(sf001))


def test_refresh_rewrites_only_changed_texts(spark, sf001, tmp_out):
    old = {f: d["text"] for f, d in _latest_docs(sf001).items()}
    new = {r["filename"]: r["text"] for r in pq.read_table(f"{sf001}/kb_docs_refresh.parquet").to_pylist()
           if r["filename"].endswith((".md", ".txt"))}
    want = {(f, i): (c, 1 if old.get(f) == t else 2) for f, t in new.items() for i, c in enumerate(_chunks(t))}
    rows = search.vector_index_refresh(spark, sf001, tmp_out).collect()
    assert {(r.filename, r.chunk_index): (r.text, r.written_by_run) for r in rows} == want and len(rows) == len(want)
    for r in rows[::25]:
        assert math.isclose(r.l2norm, math.sqrt(sum(v * v for v in _vec(r.text).values())) + 1e-9)


FOLDER = "filename STRING, modified_at TIMESTAMP, text STRING"


def test_broken_refresh_leaves_the_index_as_it_was(spark, tmp_out, monkeypatch):
    day = [dt.datetime(2026, 1, d) for d in (1, 2)]
    first = spark.createDataFrame([("a.md", day[0], "one two"), ("b.md", day[0], "three"), ("c.md", day[0], "")], FOLDER)
    later = spark.createDataFrame([("a.md", day[1], "one two"), ("d.txt", day[1], "three four")], FOLDER)
    search.build_index(spark, first, tmp_out)
    index = search.DocumentIndex(spark, tmp_out)
    before = sorted(index.entries("chunks").collect())
    with monkeypatch.context() as broken:
        broken.setattr(X, "chunk_norms", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            index.refresh(later)
    assert sorted(index.entries("chunks").collect()) == before
    rows = search.build_index(spark, later, tmp_out)
    assert {(r.filename, r.chunk_index) for r in rows.collect()} == {("a.md", 0), ("d.txt", 0)}
    assert {r.filename: r.written_by_run for r in index.documents().collect()} == {"a.md": 1, "d.txt": 2}
    added = {r.filename: r.added_at for r in spark.read.parquet(f"{tmp_out}/registry").collect()}
    assert added == {"a.md": day[0], "b.md": day[0], "d.txt": day[1]} | {"c.md": day[0]}
    index.refresh(later)
    assert index.last_run() == 2
    runs = {r.run: (r.documents, r.chunks, r.vectors) for r in spark.read.parquet(f"{tmp_out}/runs").collect()}
    assert runs == {1: (3, 2, 2), 2: (2, 2, 2)}


def test_scores_closer_than_the_limit_tie(spark):
    """Two chunks score the same but for rounding; the one that sorts first by name wins."""
    from pipeworks.operators import search as X

    postings = spark.createDataFrame([("b", 0, 1, 1), ("a", 0, 1, 1), ("c", 0, 1, 1)], "filename string, chunk_index int, bucket int, tf int")
    norms = spark.createDataFrame([("b", 0, 2.0), ("a", 0, 2.0 + 1e-12), ("c", 0, 1.9)], "filename string, chunk_index int, l2norm double")
    query = spark.createDataFrame([(1, 1, 1)], "query_id long, bucket int, tf int")
    hits = X.cosine_top_k(query, postings, norms, [], query.select("query_id"), 3).orderBy("rank").collect()
    assert [h.filename for h in hits] == ["c", "a", "b"]


def test_groups_of_chunks_and_requests_give_the_ranks_of_one_group(spark, monkeypatch):
    """Many equal chunks, more than one group of each side, and fewer rows passed on than pairs scored."""
    chunks = [(f"f{i:03}", 0, [(1, 1 + i % 3), (2, 1), (5 + i % 7, 2)]) for i in range(120)]
    queries = [(q, [(1, 1), (5 + q % 8, 1)]) for q in range(30)]
    postings = spark.createDataFrame([(f, c, b, t) for f, c, terms in chunks for b, t in terms],
                                     "filename string, chunk_index int, bucket int, tf long")
    norms = spark.createDataFrame([(f, c, math.sqrt(sum(t * t for _, t in terms)) + 1e-9) for f, c, terms in chunks],
                                  "filename string, chunk_index int, l2norm double")
    asked = spark.createDataFrame([(q, b, t) for q, terms in queries for b, t in terms], "query_id long, bucket int, tf long")
    monkeypatch.setattr(X, "CHUNKS_AT_ONCE", 25)
    monkeypatch.setattr(X, "QUERIES_AT_ONCE", 8)
    hits = X.cosine_top_k(asked, postings, norms, [], asked.select("query_id").distinct(), 5).collect()
    got = {(h.query_id, h["rank"]): h.filename for h in hits}
    for q, wanted in queries:
        weights = dict(wanted)
        scored = sorted((-round(sum(weights.get(b, 0) * t for b, t in terms) / math.sqrt(sum(t * t for _, t in terms)), 9), f)
                        for f, _, terms in chunks)
        assert [got[q, r] for r in range(1, 6)] == [f for _, f in scored[:5]]
    few = X.best_of_group(5)(pa.table({"filename": [f for f, *_ in chunks], "chunk_index": [0] * 120, "l2norm": [1.0] * 120,
                                       "terms": [[{"bucket": 1, "tf": 1}]] * 120}),
                             pa.table({"query_id": [1], "terms": [[{"bucket": 1, "tf": 1}]]}))
    assert few["filename"].to_pylist() == [f"f{i:03}" for i in range(5)]


def test_passages_give_shared_words_once(spark, sf001, expected):
    docs = {f: d["text"].split() for f, d in _latest_docs(sf001).items()}
    hits = {}
    for r in search.cosine_search_topk(spark, sf001).collect():
        if r.score > 0:
            hits.setdefault(r.query_id, {})[(r.filename, r.chunk_index)] = (r.rank, r.score)
    want = set()
    for query, found in hits.items():
        passages = []
        for name, i in sorted(found):
            if (name, i - 1) in found:
                passages[-1].append((name, i))
            else:
                passages.append([(name, i)])
        passages.sort(key=lambda p: min(found[c][0] for c in p))
        for rank, p in enumerate(passages, 1):
            name, first, last = p[0][0], p[0][1], p[-1][1]
            want.add((query, rank, name, first, last, round(max(found[c][1] for c in p), 9),
                      " ".join(docs[name][340 * first:340 * last + 400])))
    rows = search.retrieval_contexts(spark, sf001).collect()
    got = {(r.query_id, r.passage_rank, r.filename, r.first_chunk, r.last_chunk, round(r.score, 9), r.text) for r in rows}
    assert got == want and len(rows) == len(want)
    assert any(r.last_chunk > r.first_chunk for r in rows)
