"""Two tokenizers aligned against a plain comparison of all token pairs."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from telemark.llm import alignment
from telemark.llm.alignment import Tokenizers, align, default_piece_model_path, default_tokenizer_path, gallop

#: Made up for the test: odd white space, marks of special tokens, rare letters, repeats.
TEXTS = [
    "The cat sat on the mat, the cat.",
    "the the the the",
    "  two  spaces \n\n and\ttabs ",
    "Straße, naïve \U0001f600 漢字 and ﬁ",
    "<|endoftext|> <s> </s> <0x41> <unk>",
    "▁ is read as a space, so this text has no tokens",
    "a\x00b",
    "",
    None,
    " ",
    "x" * 3000,
    "The cat sat on the mat, the cat.",
]


@given(st.lists(st.booleans(), min_size=1, max_size=200), st.lists(st.booleans(), min_size=1, max_size=200))
def test_gallop_finds_the_first_value_not_less(x, y):
    n = max(len(x), len(y)) + 1
    short, long = (np.append(np.flatnonzero(v) + 1, n) for v in (x, y))
    assert gallop(short, long).tolist() == np.searchsorted(long, short).tolist()


def plain_alignment(a: list[bytes], b: list[bytes]):
    """Groups as token counts, and all overlapping pairs of positions."""
    spans = []
    for tokens in (a, b):
        ends = np.cumsum([len(t) for t in tokens]).tolist()
        spans.append(list(zip([0, *ends], ends)))
    pairs = [(i, j) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if x[0] < y[1] and y[0] < x[1]]
    common = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
    return spans, pairs, common


def test_links_and_groups_match_all_pairs(spark):
    rows = [(i if i != 4 else None, t, "extra") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)
    both = Tokenizers(default_tokenizer_path(), default_piece_model_path())
    expected, counts, links = [], Counter(), []
    for doc_id, text, _ in rows:
        a, b = both.ids(text)
        spans, pairs, common = plain_alignment(both.bytes[0][a].tolist(), both.bytes[1][b].tolist())
        written = ";".join(
            "|".join(
                ",".join(str(i) for i, (_, end) in zip(ids, spans[side]) if start < end <= stop) for side, ids in enumerate((a, b))
            )
            for start, stop in zip([0, *common], common)
        )
        linked = [(int(a[i]), int(b[j])) for i, j in pairs]
        counts.update(linked)
        links.append(linked)
        expected.append([doc_id, len(a), len(b), len(common), len(linked), written])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = []
    for (*row, written), linked in zip(expected, links):
        digest = hashlib.sha256(written.encode()).hexdigest() if written else ""
        want.append((*row, sum(counts[p] == most[p[1]] for p in linked), sum(counts[p] for p in linked), digest))
    got = [tuple(r) for r in alignment.tokenizer_alignment(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    zeros = {r[0] for r in got if r[1] == 0}
    assert {5, 7, 8} == zeros

    # With hardly any room in the table of frequent pairs the others are joined, to the same result.
    aligned = alignment.aligned_tokens(docs).select("doc_id", *alignment.LINKS)
    for room in (0, 5):
        sums = alignment.with_link_counts(aligned, alignment.pair_counts(aligned), room).collect()
        assert sorted((str(r.doc_id), r.n_best, r.count_sum) for r in sums) == sorted((str(r[0]), r[5], r[6]) for r in want)


def test_tokens_are_those_of_the_vocabulary_files():
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(default_tokenizer_path())
    plain.encode_special_tokens = True
    both = Tokenizers(default_tokenizer_path(), default_piece_model_path())
    for text in TEXTS:
        ids = both.ids(text)[0].tolist()
        assert not ids or ids == plain.encode(" " + text, add_special_tokens=False).ids


def test_no_rows(spark):
    assert alignment.tokenizer_alignment(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_align_without_tokens():
    empty = np.zeros(0, np.int64)
    assert len(align(empty, empty).group_a) == 0
