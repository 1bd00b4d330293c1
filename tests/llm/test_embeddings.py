import random

import pytest

from pipeworks.llm.components import connected_components
from pipeworks.llm.embedding_links import embedding_links

VECTORS = "vec_id long, label int, embedding array<float>, n long"


@pytest.mark.parametrize("block", [512, 4])
def test_links_match_all_pairs(spark, monkeypatch, block):
    import numpy as np

    monkeypatch.setattr("pipeworks.llm.embedding_links.BLOCK_VECTORS", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 16))
    x = np.concatenate([c + 0.12 * rng.normal(size=(12, 16)) for c in centres]).astype(np.float32)
    x = np.concatenate([x, x[:3] * 2, x[:2]])
    labels = [i % 2 for i in range(len(x))]
    rows = [(i, labels[i], v.tolist(), 0) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16]
    rows += [(100 + i, 0, v, 0) for i, v in enumerate(odd)] + [(110, None, x[0].tolist(), 0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links(spark.createDataFrame(rows, VECTORS)).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels)[None, :])
    np.fill_diagonal(linked, False)
    assert [got[i][0] for i in range(len(x))] == linked.sum(axis=1).tolist()
    assert all(got[i] == (0, i) for i in [*range(100, 106), 110])


def test_components_of_chains_stars_and_loops(spark):
    numbers = random.Random(1).sample(range(1_000), 60)
    chain = list(zip(numbers, numbers[1:]))
    star = [(5_000, 4_000 + i) for i in range(50)]
    edges = spark.createDataFrame([*chain, *star, *star, (7, 7), (None, 3_000)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert {got[n] for n in numbers} == {min(numbers)}
    assert {got[n] for n in [5_000, *range(4_000, 4_050)]} == {4_000}
    assert set(got) == {*numbers, 5_000, *range(4_000, 4_050)}
