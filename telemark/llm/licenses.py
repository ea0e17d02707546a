"""Finding license notices by template.

Templates are cut into word 3-grams and winnowed; an inverted index from the kept
fingerprints to templates picks the places of a document worth a closer look. There
a banded alignment of words reports how much of the template is present and where.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.llm.license_texts import LICENSE_TEXTS
from telemark.llm.words import PUNCTUATION, hashed_texts, window_hashes

GRAM_WORDS = 3
WINNOW = 2
LEAST_COVERAGE = 0.8
#: All template text together, at most, in characters: it goes to every task.
MOST_TEMPLATE_TEXT = 50_000_000

#: Notices by which texts state their license.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "ISC-text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD-text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"
    ),
    "Apache-2.0-text": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    **LICENSE_TEXTS,
}

_WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _words(text: str) -> list[str]:
    return [w.translate(_FOLD) for w in _WORD.findall(text)]


_FOLD = {c: c + 32 for c in range(65, 91)}


def winnowed(grams: np.ndarray) -> np.ndarray:
    """Positions of the smallest fingerprint in each run of ``WINNOW`` neighbours."""
    if len(grams) <= WINNOW:
        return np.arange(len(grams))
    runs = np.lib.stride_tricks.sliding_window_view(grams, WINNOW)
    return np.unique(runs.argmin(axis=1) + np.arange(len(runs)))


def _fingerprints(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a template's fingerprints; a template of fewer words than a gram is one hash."""
    (_, words, _), *_ = hashed_texts(pa.array([text]), True, PUNCTUATION)
    grams = window_hashes(words, GRAM_WORDS)
    at = winnowed(grams)
    return at, grams[at]


def align(template: list[str], words: list[str], band: int) -> tuple[int, int, int]:
    """Best alignment of a template to words, whose offset differs by ``band`` at most either way from the start's.

    ``words`` starts ``band`` words before the expected place. Returns the matched words
    and the first and last matched positions in ``words``.
    """
    width = 2 * band + 1
    best: list[tuple[int, int, int]] = [(0, -1, -1)] * (width + 1)
    for i, wanted in enumerate(template):
        row = [(0, -1, -1)] * (width + 1)
        for d in range(width):
            j = i + d
            same = best[d]
            if j < len(words) and words[j] == wanted:
                same = same[0] + 1, j if same[1] < 0 else same[1], j
            # A template word that is missing, or a word of the document that is too many.
            row[d] = max(same, best[d + 1] if d + 1 < width else same, row[d - 1] if d else same, key=lambda x: x[0])
        best = row
    return max(best, key=lambda x: (x[0], x[1] - x[2]))


class TemplateIndex:
    """An inverted index from fingerprints to places in templates."""

    def __init__(self, templates: dict[str, str]):
        self.words = {name: _words(text) for name, text in templates.items()}
        entries = [(h, name, p) for name, text in templates.items() if text for p, h in zip(*(x.tolist() for x in _fingerprints(text)), strict=True)]
        self.places: dict[int, list[tuple[str, int]]] = defaultdict(list)
        for h, name, p in entries:
            self.places[h].append((name, p))
        self.hashes = np.array(sorted(self.places), np.uint64)

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """Positions of grams that are in the index."""
        if not len(self.hashes):
            return np.empty(0, np.int64)
        at = np.searchsorted(self.hashes, grams).clip(max=len(self.hashes) - 1)
        return np.flatnonzero(self.hashes[at] == grams)

    def notices(self, text: str, grams: np.ndarray, hits: np.ndarray, least: float) -> Iterator[tuple[str, float, int, int]]:
        """(template, coverage, start, end) of each notice in a text, in code points."""
        spans = [m.span() for m in _WORD.finditer(text)]
        words = [text[a:b].translate(_FOLD) for a, b in spans]
        expected: dict[str, set[int]] = defaultdict(set)
        for at in hits.tolist():
            for name, p in self.places[int(grams[at])]:
                expected[name].add(at - p)
        found = []
        for name, starts in expected.items():
            template, taken = self.words[name], -1
            band = 2 + len(template) // 10
            if len(words) < least * len(template):
                continue
            for start in sorted(starts):
                if start <= taken:
                    continue
                low = start - band
                around = [""] * -min(low, 0) + words[max(low, 0) : start + len(template) + band]
                matched, first, last = align(template, around, band)
                if matched >= least * len(template):
                    taken = low + last
                    found.append((matched, matched / len(template), name, low + first, taken))
        # Where notices overlap, the one with most words in common stands.
        used = np.zeros(len(words), bool)
        for _, coverage, name, first, last in sorted(found, key=lambda x: (-x[0], -x[1], x[2], x[3])):
            if not used[first : last + 1].any():
                used[first : last + 1] = True
                yield name, coverage, spans[first][0], spans[last][1]


def _scan(templates: dict[str, str], least: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        for batch in batches:
            texts, found = batch.column("text"), []
            for first, words, bounds in hashed_texts(texts, True, PUNCTUATION):
                grams = window_hashes(words, GRAM_WORDS)
                hits = index.hits(grams)
                for i in np.unique(np.searchsorted(bounds, hits, "right") - 1).tolist():
                    own = hits[(hits >= bounds[i]) & (hits <= bounds[i + 1] - GRAM_WORDS)] - bounds[i]
                    if len(own):
                        doc_id = batch.column("doc_id")[first + i].as_py()
                        notices = index.notices(texts[first + i].as_py(), grams[bounds[i] : bounds[i + 1]], own, least)
                        found += [(doc_id, *notice) for notice in notices]
            if found:
                yield pa.record_batch([*map(pa.array, zip(*found, strict=True))], ["doc_id", "license", "coverage", "start", "end"])

    return rows


def license_notices(docs: DataFrame, templates: dict[str, str] = NOTICES, least: float = LEAST_COVERAGE) -> DataFrame:
    """License notices in every text of ``docs(doc_id, text)``.

    Returns one row per notice: doc_id, license (the template's name), coverage (the part
    of the template's words that is present, in order) and its start and end in code
    points. Letters A-Z and punctuation don't matter. Texts without a notice, null and
    empty ones give no row; repeated rows are reported again. Templates need three
    words or more.
    """
    if sum(map(len, templates.values())) > MOST_TEMPLATE_TEXT:
        raise ValueError("the templates are too large to send to every task")
    rows = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    return rows.mapInArrow(_scan(templates, least), "doc_id long, license string, coverage double, start long, end long")
