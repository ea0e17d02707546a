"""Text operators against plain Python on small corpora that hold odd rows."""

from __future__ import annotations

import base64
import codecs
import gzip
import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from telemark.llm import licenses, ngram_join, packing, passages, quality, secret_scan, toxicity
from telemark.llm.tokens import default_tokenizer_path
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_texts() -> list[tuple[int | None, str | None]]:
    """An invented corpus: copies, near copies, shared passages, and null, empty, short and long texts."""
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choice(words, n).tolist())
    base, passage = text(200), text(60)
    rows: list[tuple[int | None, str | None]] = [(i, text(int(n))) for i, n in enumerate(rng.integers(1, 150, 60))]
    rows += [(100 + i, base) for i in range(40)]
    for i in range(40):
        changed = base.split()
        changed[i * 4] = f"new{i}"
        rows.append((200 + i, " ".join(changed)))
    rows += [(300 + i, f"{text(15)}\n{passage}\t{text(15)}") for i in range(20)]
    rows += [(400, None), (401, ""), (402, " \n\t "), (403, "one"), (404, "One"), (405, "a b c d e"), (406, "A B c d e")]
    rows += [(407, "same " * 300), (408, text(20_000)), (409, "é  x ü" * 30), (None, text(30)), (101, base)]
    return rows


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame([(i, t, "x", 1.5) for i, t in made_texts()], "doc_id long, text string, node string, score double")


def rows_by_id(df, columns):
    """Sorted rows, as doc_ids may be null or repeated."""
    key = lambda row: tuple((x is None, x) for x in row)
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=key)


def test_near_duplicates_match_all_pairs(corpus):
    texts = made_texts()
    sets = []
    for _, text in texts:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    key = lambda i: (texts[i][0] is None, texts[i][0] or 0)
    want = [(texts[i][0], len(sets[i]), texts[min((j for j in range(len(texts)) if group[j] == g), key=key)][0]) for i, g in enumerate(group)]
    got = rows_by_id(ngram_join.near_duplicates(corpus), ["doc_id", "n_shingles", "component_id"])
    assert got == sorted(want, key=lambda row: tuple((x is None, x) for x in row))

    kept = ngram_join.without_near_duplicates(corpus)
    assert kept.columns == corpus.columns
    groups_with_words = {g for g, s in zip(group, sets, strict=True) if s}
    assert kept.count() == len(groups_with_words) + sum(not s for s in sets)


def test_crowd_below_the_threshold_makes_few_pairs(spark, monkeypatch):
    """Copies of one text with up to eight changed words: many are similar to the least changed ones only, some to none."""
    rng = np.random.default_rng(5)
    texts = []
    for i in range(400):
        words = [f"w{j}" for j in range(150)]
        for place in rng.choice(150, rng.integers(0, 9), replace=False):
            words[place] = f"new{i}-{place}"
        texts.append(words)
    sets = [{tuple(w[i : i + 5]) for i in range(146)} for w in texts]
    group = list(range(400))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(x & y) >= 75 * len(x | y):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    pairs, across = [], ngram_join._across
    monkeypatch.setattr(ngram_join, "_across", lambda rest, found: pairs.append(rest.count()) or across(rest, found))
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert [r.component_id for r in ngram_join.near_duplicates(docs).orderBy("doc_id").collect()] == group
    assert pairs[0] < len(texts)


def test_crowd_of_small_groups_is_joined_by_changes(spark, monkeypatch):
    """Variants of one text, most of them too far apart: their common words must not make a row for each two of them."""
    rng = np.random.default_rng(8)
    texts = []
    for i in range(300):
        words = [f"w{j}" for j in range(150)]
        kind = i % 60
        for place in np.random.default_rng(kind).choice(150, kind % 7, replace=False):
            words[place] = f"kind{kind}-{place}"
        for place in rng.choice(150, rng.integers(0, 5), replace=False):
            words[place] = f"new{i}-{place}"
        texts.append(words[: int(rng.integers(125, 151))])
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in texts]
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(x & y) >= 75 * len(x | y):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert 20 < len(set(group)) < 280
    monkeypatch.setattr(ngram_join, "LARGE_CROWD", 64)
    joined, candidates = [], ngram_join._candidates
    monkeypatch.setattr(ngram_join, "_candidates", lambda shared, *more: joined.append(shared.count()) or candidates(shared, *more))
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert [r.component_id for r in ngram_join.near_duplicates(docs).orderBy("doc_id").collect()] == group
    assert joined[0] < 30 * len(texts)


def test_index_comes_in_small_batches(monkeypatch):
    monkeypatch.setattr(ngram_join, "INDEX_ROWS", 100)
    texts = pa.record_batch({"text": [" ".join(f"{i}-{j}" for j in range(40)) for i in range(50)]})
    batches = list(ngram_join._index(np.zeros(1 << 16, np.int64), 75)(iter([texts])))
    assert sum(map(len, batches)) == 50 * 10
    assert max(map(len, batches)) <= 110


def test_parity_bits_never_exceed_the_difference_of_two_sets():
    rng = np.random.default_rng(11)
    for n in (1, 5, 60, 700, 9000):
        for new in (0, 1, n // 8, n // 2, n):
            x = rng.integers(0, 1 << 63, n).astype(np.uint64)
            y = np.concatenate([x[new:], rng.integers(0, 1 << 63, new + n // 6).astype(np.uint64)])
            least = ngram_join.least_difference(ngram_join.parity_bits(x), ngram_join.parity_bits(y))
            difference = len(np.setxor1d(x, y))
            assert 0.6 * difference <= least <= difference


def test_repeated_passages_match_a_scan_in_order(corpus):
    texts = [(i, t) for i, t in made_texts() if i != 101]
    seen, want = set(), []
    for doc_id, text in sorted(texts, key=lambda r: (r[0] is None, r[0] or 0)):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        left = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        want.append((doc_id, len(words), sum(gone), hashlib.sha256(left.encode()).hexdigest()))
    found = passages.repeated_passages(corpus.where("doc_id is null or doc_id != 101"))
    assert rows_by_id(found, ["doc_id", "n_words", "n_removed", "kept_sha256"]) == sorted(want, key=lambda r: (r[0] is None, r[0] or 0))


def test_frequent_anchors_give_the_same_passages(corpus, monkeypatch):
    columns = ["doc_id", "n_removed", "kept_sha256"]
    usual = rows_by_id(passages.repeated_passages(corpus), columns)
    stretches = passages._stretches

    def split(batches):
        for batch in batches:
            places = [[{"place": p["place"], "frequent": True} for p in row] for row in batch.column("places").to_pylist()]
            yield from stretches(iter([batch.set_column(batch.schema.get_field_index("places"), "places", pa.array(places))]))

    monkeypatch.setattr(passages, "_stretches", split)
    assert rows_by_id(passages.repeated_passages(corpus), columns) == usual


def test_automaton_reports_the_longest_match():
    automaton = passages.SuffixAutomaton()
    texts = ["a b a b c".split(), "b a a".split()]
    for text in texts:
        automaton.add(text)
    query = "b a b c a a b".split()
    runs = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    want = [max((n for n in range(e + 1) if tuple(query[e - n : e]) in runs), default=0) for e in range(1, len(query) + 1)]
    assert list(automaton.matches(query)) == want


def test_quality_counts_match_python(spark, corpus):
    trusted = spark.createDataFrame([(i,) for i in range(60)], "doc_id long")
    texts = made_texts() + [(500, "x # y\nx # y\nx # y\n\n\nz" * 9)]
    rows = quality.quality_rules(spark.createDataFrame(texts, "doc_id long, text string"), trusted)
    want = []
    for doc_id, text in texts:
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        counts = len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)
        want.append((doc_id, *counts, len(words) < 50 or 2 * len(repeated) > len(words)))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert rows_by_id(rows, columns) == sorted(want, key=lambda row: tuple((x is None, x) for x in row))
    assert rows.where("kept and base_failed or kept is null").count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_quality_verdicts_hold_as_the_corpus_grows(spark, size):
    docs, labels = (spark.read.parquet(str(data_dir() / size / f"{name}.parquet")) for name in ("documents", "labels"))
    rows = quality.quality_rules(docs, labels.where("quality = 1")).where("not base_failed").join(labels, "doc_id")
    shares = {r.quality: r.share for r in rows.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[0] == 0 and shares[1] >= 0.98


def test_quality_scores_match_python(spark):
    texts = [(1, "good plain text " * 20), (2, "bad noisy stuff " * 20), (3, "good text"), (4, None), (5, "one")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    sample = quality.trusted_sample(spark.createDataFrame([(1,), (1,), (None,)], "doc_id long"))
    buckets = 1 << 16
    weights = quality.bucket_weights(docs, sample, buckets)
    grams = {i: [*(t or "").split(), *zip((t or "").split(), (t or "").split()[1:])] for i, t in texts}
    raw, target = Counter(g for own in grams.values() for g in own), Counter(grams[1])
    shift = math.log((raw.total() + buckets) / (target.total() + buckets))
    want = {i: sum(math.log((target[g] + 1) / (raw[g] + 1)) + shift for g in own) / len(own) if own else None for i, own in grams.items()}
    got = dict(docs.select("doc_id", quality.likelihood_ratio(quality.word_hashes(quality.words_of(docs.text)), weights)).collect())
    assert got == pytest.approx(want)


def test_packing_is_an_exact_round_trip(corpus):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    texts = {i: t for i, t in made_texts() if i not in (None, 101)} | {900: "<|endoftext|> it's  a\n\n b ", 901: "  "}
    docs = corpus.sparkSession.createDataFrame(list(texts.items()), "doc_id long, text string")
    pieces = packing.pack_documents(docs).orderBy("doc_id", "start").collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    at = dict.fromkeys(ids, 0)
    for p in pieces:
        own = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")
        assert p.start == at[p.doc_id] and p.doc_tokens == len(ids[p.doc_id]) and p.ids_crc32 == zlib.crc32(own.tobytes())
        at[p.doc_id] += p.length
    assert at == {i: len(x) for i, x in ids.items()}
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    padding = 0
    for parts in sequences.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in pairwise(parts))
        size = sum(n for _, n in parts)
        assert size <= 1024
        padding += 0 if size & (size - 1) == 0 else 1024 - size
    assert padding < 0.02 * sum(map(len, ids.values()))


@pytest.mark.parametrize("limits", [packing.Limits(100, 5, 60, 4), packing.Limits(64, 2, 64, 1)])
def test_packer_keeps_every_limit(limits):
    rng = np.random.default_rng(1)
    packer, examples = packing.Packer(limits), []
    sequences = []
    for i in range(300):
        bearing = rng.random(rng.integers(1, 150)) < 0.7
        examples.append(len(bearing))
        sequences += packer.add(i, np.concatenate(([0], np.cumsum(bearing))))
    sequences += packer.finish()
    held = Counter()
    for sequence in sequences:
        assert sum(p[3] for p in sequence) <= limits.tokens and len(sequence) <= limits.segments
        assert sum(p[1][p[2] + p[3]] - p[1][p[2]] for p in sequence) <= limits.loss_tokens
        for example, _, _, length in sequence:
            held[example] += length
    assert [held[i] for i in range(300)] == examples


# Credentials in these tests are made up.
@pytest.mark.parametrize(
    "text",
    [
        "a token%3D%22abcdef123%22 b",
        "a \\u0074oken=abcdef123 b",
        "a \\u{74}oken=abcdef123 b",
        "a \\U00000074oken=abcdef123 b",
        "a \\x74\\x6fken=abcdef123 b",
        "a %u0074oken=abcdef123 b",
        "a &#116;&#x6F;ken=&quot;abcdef123 b",
        f"a {base64.b64encode('password: hunter2222'.encode('utf-16-le')).decode()} b",
        f"a {base64.b64encode(gzip.compress('password: hunter2222'.encode('utf-16-be'))).decode()} b",
        f"a {base64.b64encode(b'password: hunter2222').decode()} b",
        f"a {base64.b64encode(gzip.compress(b'secret=abcdefgh')).decode()} b",
        f"a {base64.b64encode(base64.b64encode(b'api_key = zyxwvuts')).decode()} b",
    ],
)
def test_secrets_under_encodings_are_found_in_place(text):
    plain, spans = secret_scan.find_secrets(text)
    assert not plain and len(spans) == 1
    assert text[: spans[0].start] == "a " and text[spans[0].end - 1] != " " and spans[0].end >= len(text) - 5


def test_every_copy_of_an_encoded_secret_is_found():
    # A made-up credential.
    run = base64.b64encode(b"password: hunter2222").decode()
    text = f"a {run} b {run} c"
    _, spans = secret_scan.find_secrets(text)
    assert [text[s.start : s.end] for s in spans] == [run, run]


# Made-up credentials beside bytes that aren't text, and behind a path.
@pytest.mark.parametrize(
    "text",
    [
        f"a {base64.b64encode(codecs.BOM_UTF8 + b'x password: hunter2222').decode()} b",
        f"a {base64.b64encode(b'x' + bytes([0, 255]) + b'password: hunter2222').decode()} b",
        f"a {base64.b64encode(gzip.compress(b'secret=abcdefgh' + bytes([200]))).decode()} b",
        f"a example/com/{base64.b64encode(b'password: hunter2222').decode()} b",
        f"a example/{base64.b64encode(zlib.compress(b'password: hunter2222')).decode()} b",
        "a %FFtoken%3Dabcdef123 b",
        "a \\ud800\\u0074oken=abcdef123 b",
    ],
)
def test_secrets_are_found_beside_other_bytes(text):
    plain, spans = secret_scan.find_secrets(text)
    assert not plain and {s.kind for s in spans} == {0}
    assert text[: spans[0].start].endswith(("a ", "%FF")) and spans[0].end >= len(text) - 5


@pytest.mark.parametrize("width", [76, 64, 20])
@pytest.mark.parametrize("line_break", ["\n", "\r\n  ", "\\n"])
@pytest.mark.parametrize("pack", [bytes, gzip.compress, zlib.compress])
def test_secrets_in_wrapped_base64_are_found(width, line_break, pack):
    # A made-up credential behind text that hardly compresses, so that it crosses or follows a line break.
    noise = hashlib.sha512(b"noise").hexdigest().upper()
    for before in range(40, 60):
        run = base64.b64encode(pack(f"{noise[:before]} password: hunter2222 {noise[:50]}".encode())).decode()
        block = line_break.join(run[i : i + width] for i in range(0, len(run), width))
        text = f"a {block}\n\nb"
        _, spans = secret_scan.find_secrets(text)
        assert len(spans) == 1
        if width > 20 or pack is not bytes:
            assert text[spans[0].start : spans[0].end] == block


def test_text_below_an_encoded_line_is_not_part_of_it():
    # A made-up credential.
    run = base64.b64encode(b"password: hunter22222").decode()
    _, spans = secret_scan.find_secrets(f"{run}\nThe next line")
    assert [(s.start, s.end) for s in spans] == [(0, len(run))]


def test_compressed_layers_are_read_to_their_end():
    # Made-up credentials: one behind 70 MB, one in the second of two joined gzip files, and some across the ends of pieces.
    late = gzip.compress(b"some words, " * 6_000_000 + b"password: hunter2222")
    joined = gzip.compress(b"nothing") + gzip.compress(b"password: hunter2222")
    across = [zlib.compress(b"words, " * 149_796 + b"x" * i + b" password: hunter2222 x") for i in range(0, 30, 3)]
    for data in (late, joined, *across):
        run = base64.b64encode(data).decode()
        _, spans = secret_scan.find_secrets(f"a {run} b")
        # Encoded data that repeats can look like a hexadecimal key itself.
        assert [str(s) for s in spans if s.kind == 0] == [f"assign:2:{2 + len(run)}"]


def test_secret_spans_and_redaction(spark):
    texts = ["é TOKEN = 'abcdef' x", "password: short", "AKIA" + "A1" * 8, "0123456789abcdef" * 2, "Token=abc", None, "", "ſecret=abcdefgh"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    rows = secret_scan.secret_spans(docs).orderBy("doc_id").collect()
    assert [r.spans for r in rows] == ["assign:2:17", "", "access:0:20", "hex:0:32", "", "", "", ""]
    assert rows[0].base_sha256 == hashlib.sha256(b"assign:2:17").hexdigest()
    redacted = secret_scan.redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert [r.text for r in redacted.orderBy("doc_id").collect()][:2] == ["é [secret]' x", "password: short"]


def test_license_notices(spark):
    changed = licenses.NOTICES["MIT-text"].upper().replace(" TO ANY PERSON", " TO EVERY PERSON")
    texts = [f"é x {licenses.NOTICES['MIT']} y", f"intro\n{changed}\nend", licenses.NOTICES["CC-BY-NC-4.0"], "the MIT license", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.license_notices(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license) for r in rows] == [(0, "MIT"), (1, "MIT-text"), (2, "CC-BY-NC-4.0")]
    assert texts[0][rows[0].start : rows[0].end] == "Released under the MIT License" and 0.9 < rows[1].coverage < 1


@pytest.mark.parametrize("name", list(licenses.LICENSE_TEXTS))
def test_whole_licenses_and_file_headers_are_covered(name):
    text = licenses.LICENSE_TEXTS[name].strip()
    docs = pa.record_batch([pa.array([1]), pa.array([f"before it\n{text}\nafter it"])], ["doc_id", "text"])
    (found,) = licenses._scan(licenses.NOTICES, licenses.LEAST_COVERAGE)(iter([docs]))
    (row,) = found.to_pylist()
    assert (row["license"], row["coverage"], row["start"]) == (name, 1, 10) and row["end"] >= 10 + len(text) - 2


def test_toxicity_on_held_out_rows(spark):
    rng = np.random.default_rng(5)
    words = [f"{a}{b}" for a in "bcdfghjk" for b in ("ala", "omo", "iri", "unu")]
    rows = []
    for i in range(800):
        toxic = i % 8 == 0
        own = rng.choice(words, 40).tolist() + (["idiot", "xarbo" + words[i % 30]] if toxic else [])
        rows.append((i, " ".join(own), int(toxic)))
    rows += [(9000, None, None), (9001, "", 0)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    scored = toxicity.toxicity_scores(docs, labels)
    held = scored.join(labels, "doc_id").where("held_out and toxic is not null")
    assert held.count() > 100 and held.where("predicted != toxic").count() <= 1
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    assert toxicity.fit_toxicity(docs, labels.limit(0)).score(docs).where("score >= 0.3").count() == 100


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert ngram_join.near_duplicates(docs).count() == 0
    assert passages.repeated_passages(docs).count() == 0
    assert packing.pack_documents(docs).count() == 0
    assert secret_scan.secret_spans(docs).count() == 0
    assert licenses.license_notices(docs).count() == 0
    assert quality.quality_rules(docs, docs.select("doc_id")).count() == 0
    assert toxicity.toxicity_scores(docs, labels).count() == 0
