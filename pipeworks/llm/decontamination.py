"""Benchmark items inside training documents, found by SimHash over item-sized windows.

A document's words are compared with an item in windows of the item's own length. Windows
and items carry a 64-bit SimHash of their weighted runs of five words. An index on eight
blocks of eight bits finds every item within ``RADIUS`` bits of a window: at that distance
one block at least differs in two bits or fewer, and each item is filed under all such
values. The candidates are then verified: summed smaller weights of the runs over summed
larger ones must reach 0.8. A run weighs more the fewer items have it.

Windows that share no run with any item cannot reach that, so none is built for them.
Items of fewer than five words have no run. ``held_phrases`` finds them, as whole phrases:
such words stand in many texts that never saw the benchmark, so they are searched for apart.
Null and empty texts hold no item, and items without a word are in no text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipeworks.llm.words import distinct, shingle_hashes, slices, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCKS, BLOCK_RADIUS = 8, 2
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: Items that one pass over the documents searches for; more items take more passes.
ITEMS_AT_ONCE = 5_000
WINDOWS_AT_ONCE = 4_096
LEAK = "array<struct<item_id:long,start:int,n_words:int,similarity:double>>"
LEAK_ARROW = pa.list_(
    pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("n_words", pa.int32()), ("similarity", pa.float64())])
)


def _signs(runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(runs.view(np.uint8).reshape(-1, 8), axis=1)
    return (bits * 2.0 - 1) * weights[:, None]


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 1e-9, axis=1)


@dataclass
class ItemIndex:
    """One pass's items, sorted by length: their runs, weights and fingerprints."""

    ids: np.ndarray
    lengths: np.ndarray
    runs: list[np.ndarray]
    known: np.ndarray
    weights: np.ndarray
    prints: np.ndarray
    rare: float
    run_lengths: tuple[np.ndarray, np.ndarray]

    def weigh(self, runs: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, runs), len(self.known) - 1)
        return np.where(self.known[at] == runs, self.weights[at], self.rare)

    def table(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Items of one length, and for each block and value those filed under it."""
        items = np.flatnonzero(self.lengths == length)
        values = np.arange(256, dtype=np.uint8)[None, :, None]
        blocks = self.prints[items].T[:, None, :]
        return items, np.bitwise_count(values ^ blocks) <= BLOCK_RADIUS

    def similarity(self, item: int, runs: np.ndarray) -> float:
        own, theirs = self.runs[item], np.sort(runs)
        union = distinct(np.concatenate([own, theirs]))
        counts = [np.searchsorted(x, union, "right") - np.searchsorted(x, union) for x in (own, theirs)]
        weights = self.weigh(union)
        return float((np.minimum(*counts) * weights).sum() / (np.maximum(*counts) * weights).sum())


def _index(ids: list[int], texts: list[str]) -> ItemIndex | None:
    words, bounds = [np.zeros(0, np.uint64)], [0]
    for piece in slices(pa.array(texts, pa.string())):
        own, cuts = word_hashes(piece)
        words.append(own)
        bounds += (cuts[1:] + bounds[-1]).tolist()
    words, bounds = np.concatenate(words), np.array(bounds)
    runs, cuts = shingle_hashes(words, bounds, SHINGLE_WORDS)
    lengths = np.diff(bounds)
    used = np.flatnonzero(lengths >= SHINGLE_WORDS)
    if not len(used):
        return None
    sets = [np.sort(runs[cuts[i] : cuts[i + 1]]) for i in used]
    known, n_items = np.unique(np.concatenate([distinct(x) for x in sets]), return_counts=True)
    of_run = np.concatenate(sets)
    length_of_run, order = np.repeat(lengths[used], [len(x) for x in sets]), np.argsort(of_run)
    index = ItemIndex(
        np.array(ids)[used], lengths[used], sets, known, np.log1p(len(used) / n_items),
        np.zeros((0, BLOCKS), np.uint8), float(np.log1p(len(used))),
        (of_run[order], length_of_run[order]),
    )
    index.prints = _fingerprints(np.array([_signs(x, index.weigh(x)).sum(axis=0) for x in sets]))
    return index


def item_indexes(items: DataFrame) -> list[ItemIndex]:
    """Indexes over the ``items`` (item_id, text), each of about ``ITEMS_AT_ONCE`` items."""
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    passes = -(-items.count() // ITEMS_AT_ONCE)
    out = []
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text")
        rows = own.toArrow()
        out.append(_index(rows["item_id"].to_pylist(), rows["text"].to_pylist()))
    return [x for x in out if x]


def _search(index: ItemIndex, tables: dict, runs: np.ndarray, hits: np.ndarray) -> list[dict]:
    """The items in one document, from its runs and the places of those that items have."""
    best: dict[int, tuple[float, int]] = {}
    of_run, length_of_run = index.run_lengths
    first, last = np.searchsorted(of_run, runs[hits]), np.searchsorted(of_run, runs[hits], "right")
    spread = np.repeat(np.arange(len(hits)), last - first)
    entry = np.arange(len(spread)) - np.repeat(np.cumsum(last - first) - last, last - first)
    lengths = length_of_run[entry]
    for length in distinct(lengths).tolist():
        n = length - SHINGLE_WORDS + 1
        shared = hits[distinct(spread[lengths == length])]
        starts = distinct((shared[:, None] - np.arange(n)[None, :]).ravel())
        starts = distinct(np.clip(starts, 0, max(0, len(runs) - n)))
        if length not in tables:
            tables[length] = index.table(length)
        items, filed = tables[length]
        for part in np.split(starts, np.flatnonzero(np.diff(starts) > n) + 1):
            for lo in range(0, len(part), WINDOWS_AT_ONCE):
                begin = part[lo : lo + WINDOWS_AT_ONCE]
                region = runs[begin[0] : begin[-1] + n]
                sums = np.zeros((len(region) + 1, 64))
                np.cumsum(_signs(region, index.weigh(region)), axis=0, out=sums[1:])
                stop = np.minimum(begin - begin[0] + n, len(region))
                prints = _fingerprints(sums[stop] - sums[begin - begin[0]])
                near = np.zeros((len(begin), len(items)), bool)
                for block in range(BLOCKS):
                    near |= filed[block][prints[:, block]]
                for window, i in zip(*np.nonzero(near), strict=True):
                    item = items[i]
                    if np.bitwise_count(prints[window] ^ index.prints[item]).sum() <= RADIUS:
                        at = int(begin[window])
                        found = index.similarity(item, runs[at : at + n])
                        if found >= SIMILARITY and (found, -at) > best.get(item, (0.0, 0)):
                            best[item] = (found, -at)
    return [
        {"item_id": int(index.ids[i]), "start": -at, "n_words": int(index.lengths[i]), "similarity": found}
        for i, (found, at) in sorted(best.items())
    ]


def _leaks_of_pass(index: ItemIndex, text: Column) -> Column:
    @F.arrow_udf(LEAK)
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables: dict = {}
        known = np.zeros(1 << 20, bool)
        known[(index.known >> np.uint64(44)).astype(np.int64)] = True
        for texts in columns:
            out: list[list[dict]] = []
            for piece in slices(texts):
                runs, bounds = shingle_hashes(*word_hashes(piece), SHINGLE_WORDS)
                maybe = np.flatnonzero(known[(runs >> np.uint64(44)).astype(np.int64)])
                maybe = maybe[np.isin(runs[maybe], index.known)]
                found: list[list[dict]] = [[] for _ in range(len(piece))]
                doc = np.searchsorted(bounds, maybe, "right") - 1
                for i in distinct(doc).tolist():
                    found[i] = _search(index, tables, runs[bounds[i] : bounds[i + 1]], maybe[doc == i] - bounds[i])
                out += found
            yield pa.array(out, LEAK_ARROW)

    return find(text)


def leaked_items(indexes: list[ItemIndex], text: Column) -> Column:
    """The items a text holds: each one's id, first word, length and similarity."""
    return F.concat(F.array().cast(LEAK), *(_leaks_of_pass(x, text) for x in indexes))


def short_items(items: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length below five words, the hashes of the items that long, sorted, and their ids."""
    n_words = F.regexp_count("text", F.lit(WORD))
    few = items.where("item_id IS NOT NULL").where(n_words.between(1, SHINGLE_WORDS - 1))
    rows = few.select("item_id", "text").distinct().toArrow()
    ids, found = rows["item_id"].to_numpy(), {n: [] for n in range(1, SHINGLE_WORDS)}
    first = 0
    for piece in slices(rows["text"].combine_chunks()):
        words, bounds = word_hashes(piece)
        for n in found:
            runs, cuts = shingle_hashes(words, bounds, n)
            own = np.flatnonzero(np.diff(bounds) == n)
            found[n].append((runs[cuts[own]], ids[first + own]))
        first += len(piece)
    out = {}
    for n, parts in found.items():
        hashes, owners = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else ([], [])
        if len(hashes):
            order = np.lexsort((owners, hashes))
            out[n] = hashes[order], owners[order]
    return out


def held_phrases(phrases: dict[int, tuple[np.ndarray, np.ndarray]], text: Column) -> Column:
    """The short items whose words stand in a text one after the other, each with its first place."""
    if not phrases:
        return F.array().cast(LEAK)

    @F.arrow_udf(LEAK)
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            out: list[list[dict]] = []
            for piece in slices(texts):
                words, bounds = word_hashes(piece)
                found: list[list[dict]] = [[] for _ in range(len(piece))]
                for n, (hashes, owners) in phrases.items():
                    runs, cuts = shingle_hashes(words, bounds, n)
                    at = np.flatnonzero(np.isin(runs, hashes))
                    doc = np.searchsorted(cuts, at, "right") - 1
                    order = np.lexsort((at, runs[at], doc))
                    at, doc = at[order], doc[order]
                    same = (doc[1:] == doc[:-1]) & (runs[at[1:]] == runs[at[:-1]])
                    for i in np.flatnonzero(np.append(True, ~same)[: len(at)]):
                        known = slice(*(np.searchsorted(hashes, runs[at[i]], side) for side in ("left", "right")))
                        start = int(at[i] - cuts[doc[i]])
                        found[doc[i]] += [
                            {"item_id": int(x), "start": start, "n_words": n, "similarity": 1.0} for x in owners[known]
                        ]
                out += found
            yield pa.array(out, LEAK_ARROW)

    return find(text)
