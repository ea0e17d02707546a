"""Mixing, sharding, near vectors and components on small tables that hold odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from telemark.llm import components, mixing, sharding, vectors


@pytest.fixture(scope="module")
def sources(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "w " * int(n), "hot" if i % 3 else f"s{i % 5}") for i, n in enumerate(rng.integers(0, 90, 900))]
    rows += [(None, "a b c", None), (5000, None, "s1"), (5001, "", None), (5002, "a b", "empty-ish"), (6000, "w w", "s1"), (6000, "w w", "s1")]
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")


def filled(sizes: list[int], weights: list[float]) -> list[float]:
    """Targets by sharing again and again what is over the limit."""
    targets, full = [0.0] * len(sizes), set()
    for _ in sizes:
        left = 1.5 * sum(sizes) - sum(2 * sizes[i] for i in full)
        total = sum(w for i, w in enumerate(weights) if i not in full)
        targets = [2.0 * s if i in full else left * w / total for i, (s, w) in enumerate(zip(sizes, weights, strict=True))]
        over = {i for i, (t, s) in enumerate(zip(targets, sizes, strict=True)) if t > 2 * s}
        if not over - full:
            return targets
        full |= over
    return targets


def test_sources_meet_their_targets(sources):
    rows = mixing.mix_sizes(sources).collect()
    assert len(rows) == sources.count()
    names = {r.doc_id: r.source for r in sources.collect()}
    by_source: dict = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        by_source.setdefault((names[r.doc_id] is None, names[r.doc_id] or ""), []).append(r)
    order = sorted(by_source)
    sizes = [sum(r.size for r in by_source[s]) for s in order]
    targets = filled(sizes, [(3.0, 1.0, 2.0)[i % 3] for i in range(len(order))])
    for name, size, target in zip(order, sizes, targets, strict=True):
        own = by_source[name]
        assert own[0].source_size == size and own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= 2
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sizes(sources.repartition(5)).collect()))


def test_mixed_documents_keep_their_columns(sources):
    mixed = mixing.mixed_documents(sources)
    assert mixed.columns == sources.columns
    words = mixed.select(mixing.word_count(mixed.text).alias("n")).groupBy().sum("n").first()[0]
    total = sources.select(mixing.word_count(sources.text).alias("n")).groupBy().sum("n").first()[0]
    assert words == pytest.approx(1.5 * total, rel=0.02)


@pytest.mark.parametrize("limit", [50, 1000, 10**9])
def test_shards_stay_under_their_limit(sources, limit):
    rows = sharding.assign_shards(sources, limit).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in sources.collect())
    shards: dict = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r)
    for own in shards.values():
        assert own[0].shard_docs == len(own) and own[0].shard_bytes == sum(r.bytes for r in own)
        assert own[0].shard_bytes <= limit or sum(r.bytes > 0 for r in own) == 1
    assert len(shards) == 1 or limit < 10**9


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 40)
    monkeypatch.setattr(vectors, "CELL_ROWS", 20)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((12, 16))
    rows = [(i, (base[i % 12] + rng.standard_normal(16) * 0.13).tolist(), i % 2) for i in range(400)]
    rows += [(1000 + i, base[0].tolist(), 0) for i in range(60)]
    rows += [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, [None] * 16, 0), (2004, [], 0)]
    rows += [(2005, base[0].tolist(), None), (2006, base[0].tolist()[:8], 0), (2007, [float("inf")] * 16, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    sound = [(i, v, y) for i, v, y in rows if y is not None and v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([v for _, v, _ in sound], np.float32).astype(float)
    unit /= np.sqrt((unit**2).sum(axis=1))[:, None]
    label = np.array([y for *_, y in sound])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = np.arange(len(sound))
    for _ in sound:
        group = np.minimum(group, np.where(linked, group, len(sound)).min(axis=1))
    want = {i: (0, i) for i, *_ in rows} | {s[0]: (int(n), sound[g][0]) for s, n, g in zip(sound, linked.sum(axis=1), group, strict=True)}
    got = vectors.near_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3), (201, 200)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert dict(found.collect()) == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)} | {201: 200}


def test_mix_is_the_same_when_sources_are_too_many_to_send(sources, monkeypatch):
    sent = mixing.mix_sizes(sources).collect()
    monkeypatch.setattr(mixing, "MOST_SENT_SOURCES", 0)
    assert sorted(map(repr, mixing.mix_sizes(sources).collect())) == sorted(map(repr, sent))
