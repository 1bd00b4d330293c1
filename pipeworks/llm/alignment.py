"""Alignment of two tokenizers' tokens over the same bytes.

Both tokenizers encode a space and the text. Wherever a token of each ends at the same
byte, a group closes; tokens of one group overlap each other and no others. Two tokens are
linked when their byte ranges overlap, and a pair of ids is as strong as the number of
links that hold it in the whole corpus.

The tokens that end in a byte range make a fragment: an open head up to the first common
end, closed groups, and an open tail. Joining two neighbouring fragments closes the group
across their border. The join is associative, so the parts of a very long text are encoded
in separate tasks and joined as a tree. Long texts are cut before a space between two
letters, where both tokenizers always start a new token.

Texts that are null or empty, or that a tokenizer does not give back byte for byte, have no
tokens. Rows that repeat a ``doc_id`` are separate texts, and other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipeworks.llm.storage import stored

#: Longer texts are encoded in parts of about this many characters.
PART_CHARS = 1 << 16
#: Fragments that one task joins in one step.
JOINED_AT_ONCE = 8
#: Id pairs whose strength every executor holds; links of rarer pairs are shuffled.
COMMON_PAIRS = 1 << 20
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SAFE_CUT = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")

COUNTS = "n_a LONG, n_b LONG, n_groups LONG, n_links LONG, groups_sha256 STRING"
LINKS = "link_a ARRAY<INT>, link_b ARRAY<INT>, times ARRAY<INT>"
FRAGMENT = (
    "doc LONG, doc_id LONG, part INT, valid BOOLEAN, closed BOOLEAN, head_a ARRAY<INT>, head_b ARRAY<INT>, "
    "tail_a ARRAY<INT>, tail_b ARRAY<INT>, n_groups LONG, groups STRING, n_a LONG, n_b LONG, " + LINKS
)


class Body(NamedTuple):
    """Closed groups as text, their number, and the ids of every link in them."""

    groups: str
    n_groups: int
    n_a: int
    n_b: int
    link_a: np.ndarray
    link_b: np.ndarray


class Fragment(NamedTuple):
    """Tokens of a byte range; without a ``body`` no group closes in it and all are in the head."""

    head: tuple[np.ndarray, np.ndarray]
    body: Body | None
    tail: tuple[np.ndarray, np.ndarray]


NO_IDS = np.zeros(0, np.int32)
NO_TOKENS = (NO_IDS, NO_IDS)


class Vocabularies:
    """Both tokenizers, and the bytes that each of their tokens stands for."""

    def __init__(self, byte_vocabulary: dict[bytes, int], piece_model: bytes) -> None:
        import sentencepiece
        import tiktoken

        self.a = tiktoken.Encoding("a", pat_str=WORD_PATTERN, mergeable_ranks=byte_vocabulary, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        bytes_a = [b""] * (1 + max(byte_vocabulary.values()))
        for token, i in byte_vocabulary.items():
            bytes_a[i] = token
        pieces = range(self.b.vocab_size())
        bytes_b = [
            bytes([int(self.b.id_to_piece(i)[1:-1], 16)])
            if self.b.is_byte(i)
            else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in pieces
        ]
        self.bytes = bytes_a, bytes_b
        self.sizes = tuple(np.array([len(x) for x in table]) for table in self.bytes)
        n = max(map(len, self.bytes))
        self.numbers = [f"{i}{mark}" for mark in ",|;" for i in range(n)]
        self.n = n

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers for a space and ``text``, or None where bytes get lost."""
        wanted = b" " + text.encode()
        a = self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int32)
        b = np.array(self.b.encode(text), np.int32)
        for ids, table in zip((a, b), self.bytes, strict=True):
            if b"".join(map(table.__getitem__, ids.tolist())) != wanted:
                return None
        return a, b

    def ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])

    def close(self, a: np.ndarray, b: np.ndarray) -> Body:
        """All groups of tokens that start and end at common bytes."""
        end_a, end_b = self.ends(a, b)
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        last_a, last_b = np.searchsorted(end_a, cuts), np.searchsorted(end_b, cuts)
        # Each token's place in the written groups: A's of a group, then B's.
        code = np.empty(len(a) + len(b), np.int64)
        group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        before_b, before_a = np.append(0, last_b + 1), last_a + 1
        marks_a, marks_b = a.astype(np.int64), b.astype(np.int64)
        marks_a[last_a] += self.n
        marks_b[last_b] += 2 * self.n
        code[np.arange(len(a)) + before_b[group_a]] = marks_a
        code[np.arange(len(b)) + before_a[group_b]] = marks_b
        groups = "".join(map(self.numbers.__getitem__, code.tolist()))
        # Between two neighbouring ends, of either side, lies exactly one overlap.
        ends = np.union1d(end_a, end_b)
        return Body(groups, len(cuts), len(a), len(b), a[np.searchsorted(end_a, ends)], b[np.searchsorted(end_b, ends)])

    def fragment(self, a: np.ndarray, end_a: np.ndarray, b: np.ndarray, end_b: np.ndarray) -> Fragment:
        """The tokens that end in a byte range, given by their ids and ends."""
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        if not len(cuts):
            return Fragment((a, b), None, NO_TOKENS)
        (i, k), (j, m) = (np.searchsorted(x, cuts[[0, -1]]) + 1 for x in (end_a, end_b))
        return Fragment((a[:i], b[:j]), self.close(a[i:k], b[j:m]), (a[k:], b[m:]))

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring byte ranges."""
        if left.body is None:
            return Fragment(_chain(left.head, right.head), right.body, right.tail)
        across = _chain(left.tail, right.head)
        if right.body is None:
            return Fragment(left.head, left.body, across)
        return Fragment(left.head, _append(left.body, self.close(*across), right.body), right.tail)

    def whole(self, text: Fragment) -> Body:
        """All groups of a fragment that covers a whole text."""
        first = self.close(*text.head)
        return first if text.body is None else _append(first, text.body, self.close(*text.tail))


def _chain(left: tuple, right: tuple) -> tuple:
    return tuple(np.concatenate(x) for x in zip(left, right, strict=True))


def _append(*bodies: Body) -> Body:
    groups, n_groups, n_a, n_b, link_a, link_b = zip(*bodies, strict=True)
    return Body("".join(groups), sum(n_groups), sum(n_a), sum(n_b), np.concatenate(link_a), np.concatenate(link_b))


def read_vocabularies(byte_bpe: str, piece_bpe: str) -> tuple[dict[bytes, int], bytes]:
    """A byte-level vocabulary file (.json) by token bytes, and a piece model file's content.

    Such vocabularies write a byte as a printable character: itself where it is one, else
    the next of those from U+0100 on. Ids rise in the order of merges. Tokens that are not
    made of such characters only are special and left out.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in printable]
    byte_of = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(others)}
    with open(byte_bpe, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content.get("added_tokens", [])}
    tokens = {bytes(byte_of[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
    with open(piece_bpe, "rb") as file:
        return tokens, file.read()


def _cut(text: str) -> list[str]:
    """Parts of a text, each without the space before it."""
    parts, start = [], 0
    while found := SAFE_CUT.search(text, start + PART_CHARS):
        parts.append(text[start : found.start()])
        start = found.end()
    return [*parts, text[start:]]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, doc_id, text in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            for i, part in enumerate(_cut(text)):
                yield pa.RecordBatch.from_pylist([{"doc": doc, "doc_id": doc_id, "part": i, "text": part}], PART_SCHEMA)


PART_SCHEMA = pa.schema([("doc", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int32()), ("text", pa.string())])


def _counted_links(body: Body) -> dict:
    pair, times = np.unique(body.link_b.astype(np.int64) << 32 | body.link_a, return_counts=True)
    return {
        "link_a": (pair & 0xFFFFFFFF).astype(np.int32),
        "link_b": (pair >> 32).astype(np.int32),
        "times": times.astype(np.int32),
    }


def _result(doc_id: int, body: Body | None) -> dict:
    if body is None or not body.n_a:
        return {"doc_id": doc_id, "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "",
                "link_a": NO_IDS, "link_b": NO_IDS, "times": NO_IDS}
    digest = hashlib.sha256(body.groups[:-1].encode()).hexdigest()
    return {"doc_id": doc_id, "n_a": body.n_a, "n_b": body.n_b, "n_groups": body.n_groups,
            "n_links": len(body.link_a), "groups_sha256": digest, **_counted_links(body)}


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[x.name] for r in rows], x.type) for x in schema], schema=schema)


def _lists(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.list_(pa.int32())) for name in names]


RESULT_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), *((x, pa.int64()) for x in ("n_a", "n_b", "n_groups", "n_links")),
     ("groups_sha256", pa.string()), *_lists("link_a", "link_b", "times")]
)
FRAGMENT_SCHEMA = pa.schema(
    [("doc", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int32()), ("valid", pa.bool_()), ("closed", pa.bool_()),
     *_lists("head_a", "head_b", "tail_a", "tail_b"), ("n_groups", pa.int64()), ("groups", pa.string()),
     ("n_a", pa.int64()), ("n_b", pa.int64()), *_lists("link_a", "link_b", "times")]
)


def align_tokens(docs: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """A row for each row of ``docs`` (doc_id, text) with its numbers of tokens, groups and links.

    ``groups_sha256`` is the digest of the groups, written like ``7,8|5;9|6,2``. ``link_a``,
    ``link_b`` and ``times`` list the different pairs of linked ids.
    """
    files = read_vocabularies(byte_bpe, piece_bpe)

    def align_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Vocabularies(*files)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                tokens = both.encode(text.as_py()) if text.as_py() else None
                rows.append(_result(doc_id, tokens and both.close(*tokens)))
                held += len(rows[-1]["link_a"])
                if held > 1 << 20:
                    yield _batch(rows, RESULT_SCHEMA)
                    rows, held = [], 0
            yield _batch(rows, RESULT_SCHEMA)

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Vocabularies(*files)
        for batch in batches:
            for row in batch.to_pylist():
                tokens = both.encode(row.pop("text"))
                a, b = tokens or NO_TOKENS
                end_a, end_b = both.ends(a, b)
                yield _batch([row | _row_of(both.fragment(a, end_a, b, end_b), tokens is not None)], FRAGMENT_SCHEMA)

    def join_neighbours(key: tuple, table: pa.Table) -> pa.Table:
        both = Vocabularies(*files)
        rows = table.sort_by("part").to_pylist()
        joined = reduce(both.join, map(_fragment_of, rows))
        first = {"doc": rows[0]["doc"], "doc_id": rows[0]["doc_id"], "part": rows[0]["part"] // JOINED_AT_ONCE}
        return pa.Table.from_batches([_batch([first | _row_of(joined, all(r["valid"] for r in rows))], FRAGMENT_SCHEMA)])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Vocabularies(*files)
        for batch in batches:
            for row in batch.to_pylist():
                body = both.whole(_fragment_of(row)) if row["valid"] else None
                yield _batch([_result(row["doc_id"], body)], RESULT_SCHEMA)

    result = f"doc_id LONG, {COUNTS}, {LINKS}"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.length("text") > PART_CHARS, F.lit(False))
    short = texts.where(~is_long).mapInArrow(align_whole, result)
    long = texts.where(is_long).select(F.monotonically_increasing_id().alias("doc"), "doc_id", "text")
    parts = long.mapInArrow(_parts, "doc LONG, doc_id LONG, part INT, text STRING").repartition("doc", "part")
    fragments = stored(parts.mapInArrow(encode_parts, FRAGMENT), "fragments")
    while (fragments.agg(F.max("part")).first()[0] or 0) > 0:
        near = (F.col("part") / JOINED_AT_ONCE).cast("int")
        fragments = stored(fragments.groupBy("doc", near).applyInArrow(join_neighbours, FRAGMENT), "fragments")
    return short.unionByName(fragments.mapInArrow(finish, result))


def _row_of(text: Fragment, valid: bool) -> dict:
    body = text.body or Body("", 0, 0, 0, NO_IDS, NO_IDS)
    (head_a, head_b), (tail_a, tail_b) = text.head, text.tail
    return {"valid": valid, "closed": text.body is not None, "head_a": head_a, "head_b": head_b, "tail_a": tail_a,
            "tail_b": tail_b, "n_groups": body.n_groups, "groups": body.groups, "n_a": body.n_a, "n_b": body.n_b,
            **_counted_links(body)}


def _fragment_of(row: dict) -> Fragment:
    ids = {x: np.array(row[x], np.int32) for x in ("head_a", "head_b", "tail_a", "tail_b", "link_a", "link_b", "times")}
    links = (np.repeat(ids[x], ids["times"]) for x in ("link_a", "link_b"))
    body = Body(row["groups"], row["n_groups"], row["n_a"], row["n_b"], *links) if row["closed"] else None
    return Fragment((ids["head_a"], ids["head_b"]), body, (ids["tail_a"], ids["tail_b"]))


def pair_strengths(aligned: DataFrame) -> DataFrame:
    """Rows (link_a, link_b, n, best): the links that hold a pair, and whether its B id has no stronger pair."""
    links = aligned.select(F.explode(F.arrays_zip("link_a", "link_b", "times")).alias("x")).select("x.*")
    pairs = links.groupBy("link_a", "link_b").agg(F.sum("times").alias("n"))
    pairs = stored(pairs, "pairs")
    most = pairs.groupBy("link_b").agg(F.max("n").alias("most"))
    return pairs.join(most, "link_b").select("link_a", "link_b", "n", (F.col("n") == F.col("most")).alias("best"))


def token_alignment(docs: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """``align_tokens`` with ``n_best`` and ``count_sum`` in place of the links.

    ``count_sum`` adds up the strengths of a text's links; ``n_best`` counts those whose pair
    is the strongest of its B id, ties included.
    """
    aligned = align_tokens(docs, byte_bpe, piece_bpe)
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    pairs = stored(pair_strengths(aligned), "strengths")
    common = F.broadcast(pairs.orderBy(F.desc("n")).limit(COMMON_PAIRS))
    links = aligned.select("row", F.explode(F.arrays_zip("link_a", "link_b", "times")).alias("x")).select("row", "x.*")
    known = links.join(common, ["link_a", "link_b"], "left")
    rare = known.where("n IS NULL").select("row", "link_a", "link_b", "times").join(pairs, ["link_a", "link_b"])
    sums = [
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"),
    ]
    found = known.where("n IS NOT NULL").unionByName(rare).groupBy("row").agg(*sums)
    out = aligned.drop("link_a", "link_b", "times").join(found, "row", "left").drop("row")
    return out.fillna(0, ["n_best", "count_sum"])


def tokenizer_files(folder: str | None = None) -> tuple[str, str]:
    """The two vocabulary files in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
