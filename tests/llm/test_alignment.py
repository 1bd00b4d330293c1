"""Aligned tokens against a plain search for overlaps, token by token."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from pipeworks.llm import alignment

FILES = alignment.tokenizer_files()
TEXTS = [
    None, "", " ", "a", "a", "Two  spaces, tabs\tand\nlines ", "naïve café 東京 \U0001f389", "<|endoftext|> <s>",
    "mark ▁ is lost", "word " * 40, "internationalisation of tokenizers " * 20, "x" * 300, "1,234.50 + '7's",
]


@pytest.fixture(scope="module")
def both():
    return alignment.Vocabularies(*alignment.read_vocabularies(*FILES))


def plain(both, text):
    """Groups and links of a text by comparing every token with every other."""
    tokens = both.encode(text) if text else None
    if tokens is None:
        return "", Counter(), (0, 0, 0)
    spans = []
    for ids, sizes in zip(tokens, both.sizes):
        at, side = 0, []
        for i in ids.tolist():
            side.append((i, at, at + int(sizes[i])))
            at = side[-1][2]
        spans.append(side)
    links = Counter((a, b) for a, s, e in spans[0] for b, s2, e2 in spans[1] if s < e2 and s2 < e)
    cuts, start, groups = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}), 0, []
    for cut in cuts:
        groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in spans))
        start = cut
    return ";".join(groups), links, (len(spans[0]), len(spans[1]), len(cuts))


@pytest.mark.parametrize("part_chars, common", [(1 << 16, 1 << 20), (15, 5)])
def test_alignment_matches_plain_search(spark, both, monkeypatch, part_chars, common):
    monkeypatch.setattr(alignment, "PART_CHARS", part_chars)
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    rows = [(i, t, 1, 2) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, `row` int")
    got = {r.doc_id: r for r in alignment.token_alignment(docs, *FILES).collect()}
    wanted = [plain(both, t) for t in TEXTS]
    total = sum((links for _, links, _ in wanted), Counter())
    most = {}
    for (_, b), n in total.items():
        most[b] = max(n, most.get(b, 0))
    assert len(got) == len(TEXTS)
    for i, (groups, links, sizes) in enumerate(wanted):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups) == sizes
        assert r.n_links == sum(links.values())
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert r.count_sum == sum(n * total[pair] for pair, n in links.items())
        assert r.n_best == sum(n for pair, n in links.items() if total[pair] == most[pair[1]])


def test_any_cut_into_byte_ranges_joins_to_the_same_groups(both):
    a, b = both.encode("Unbelievably long-winded tokenizations, e.g. antidisestablishmentarianism!")
    ends = both.ends(a, b)
    whole = both.close(a, b)
    random.seed(3)
    for _ in range(100):
        cuts = [0, *sorted(random.sample(range(1, int(ends[0][-1])), random.randint(0, 9))), int(ends[0][-1])]
        pieces = []
        for low, high in zip(cuts, cuts[1:]):
            inside = [(low < e) & (e <= high) for e in ends]
            pieces.append(both.fragment(a[inside[0]], ends[0][inside[0]], b[inside[1]], ends[1][inside[1]]))
        while len(pieces) > 1:
            i = random.randrange(len(pieces) - 1)
            pieces[i : i + 2] = [both.join(*pieces[i : i + 2])]
        joined = both.whole(pieces[0])
        assert joined[:4] == whole[:4]
        assert np.array_equal(joined.link_a, whole.link_a) and np.array_equal(joined.link_b, whole.link_b)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.token_alignment(docs, *FILES).count() == 0
