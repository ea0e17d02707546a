"""Source comparison against plain arithmetic over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from telemark.llm import source_terms


def plain(rows: list[tuple], least: int) -> set[tuple]:
    docs, counts, groups = Counter(), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        fold = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", fold)
        docs.update((lang, t) for t in set(terms))
        counts[lang, source].update(terms)
        groups[lang].add(source)
    found = set()
    for lang, sources in groups.items():
        kept = [t for (own, t), n in docs.items() if own == lang and n >= least]

        def share(counter):
            total = sum(counter[t] for t in kept)
            return {t: 1 + 10**9 * (counter[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: share(counts[lang, s]) for s in sources}
        q = share(sum((counts[lang, s] for s in sources), Counter()))
        f = lambda x, y: (x - y) ** 2 // (x + y)
        for s in sources:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-f(p[s][t], q[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                found |= {(lang, s, part, item, -value, rank + 1) for rank, (value, _, item) in enumerate(items)}
    return found


@pytest.mark.parametrize("least", [1, 3, 10, 1000])
def test_matches_plain_arithmetic(spark, least):
    rng = random.Random(5)
    words = ["".join(rng.choices(["an", "Té", "漢", "abcd", "x"], k=rng.randint(1, 7))) for _ in range(60)]
    rows = []
    for i in range(400):
        text = rng.choice([" ", "1", "\n[", "@"]).join(rng.choices(words, range(60, 0, -1), k=rng.randint(0, 30)))
        rows.append((i, text, rng.choice(["en", "en", "de", None, ""]), rng.choice(["a", "b", "ü", None, "rare" if i % 40 == 0 else "a"])))
    rows += [(1000, None, "en", "silent"), (1001, "alone", "fr", "only"), (1001, "alone", "fr", "only"), (None, "an " * 20_000, "en", "a")]
    docs = spark.createDataFrame([(*r, "extra", 1) for r in rows], "doc_id long, text string, lang string, source string, term string, n int")
    got = [tuple(r) for r in source_terms.source_divergence(docs.repartition(5), least).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, least)


def test_shares_of_large_counts_are_exact():
    counts, total = np.array([0, 5, 10**14 - 7, 3 * 10**13]), 10**15
    want = [1 + 10**9 * (int(c) + 2) // (total + 2 * 10**6) for c in counts]
    assert source_terms.shares(counts, np.array(total), 10**6).tolist() == want


def test_no_rows(spark):
    assert source_terms.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
