"""Exact copies, ranked search and token alignment on small made-up rows against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripscope.llm import alignment, copies, ranking

DOCS = "doc_id bigint, text string, hash string, terms int, block string, item_id int"
ITEMS = "item_id bigint, text string, doc_id string, rank int"
# Texts with null, empty, blank, repeated, very long and oddly encoded cases, all made up.
TEXTS = [None, "", " ", "one two", "one two", "One TWO!", "one  two", "</s><|endoftext|> [INST]", "▁ tab\tand\r\nlines é漢字😀  ", "é",
         "é", "word " * 3000, "x" * 20_000, "0 1 2\x00 3"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = [a + b for a in "the on an re ñe ti 漢 7".split() for b in ["", "r", "s", "ndo"]]
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(150)] + ["copied text here"] * 40
    return [*enumerate(texts), (3, "one two"), (None, "one two"), (None, "alone without an id"), (None, "alone without an id")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, text, "h", 1, "b", 2) for i, text in rows], DOCS).repartition(5)


def _weak_hash(text):
    """A made-up hash with many collisions."""
    return F.length(text) % 3


@pytest.mark.parametrize("hashed", [copies.content_hash, _weak_hash])
@pytest.mark.parametrize("most_common", [10, 10_000])
def test_copies_equal_a_plain_grouping(docs, rows, hashed, most_common, monkeypatch):
    monkeypatch.setattr(copies, "MOST_COMMON", most_common)
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    expected = Counter()
    for i, text in rows:
        group = groups[text or ""]
        keep = max((x for x in group if x is not None), default=None)
        expected[i, keep, len(group), i == keep, hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, copies.mark_copies(docs, hashed).collect())) == expected


def test_one_document_of_each_text_stays(docs, rows):
    kept = copies.distinct_documents(docs)
    assert kept.columns == docs.columns
    expected = defaultdict(list)
    for i, text in rows:
        expected[text or ""].append(-1 if i is None else i)
    assert {(r.text, -1 if r.doc_id is None else r.doc_id, r.hash) for r in kept.collect()} == {(t, max(i), "h") for t, i in expected.items()}
    assert kept.count() == len(expected)


def test_copies_in_an_empty_table(docs):
    assert copies.mark_copies(docs.limit(0)).collect() == [] and copies.distinct_documents(docs.limit(0)).collect() == []


def _terms(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _ranked(rows, items, k=10):
    """The stated formula, document by document."""
    counts = [(i, Counter(_terms(text))) for i, text in rows]
    total = sum(1 for _, c in counts if c)
    length = sum(sum(c.values()) for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    expected = []
    for item, text in {(i, t) for i, t in items}:
        found = []
        for i, c in counts:
            m = 100 - 90 + 90 * sum(c.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(_terms(text)) if c[t])
            if score > 0:
                found.append((-score, i is None, i))
        expected += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(found, key=lambda f: (f[0], f[1], f[2] or 0))[:k], 1)]
    return Counter(expected)


@pytest.mark.parametrize("at_once, cells", [(1024, 4 << 20), (7, 100)])
def test_ranks_equal_the_plain_formula(spark, docs, rows, at_once, cells, monkeypatch):
    rng = random.Random(2)
    texts = [text for _, text in rows if text and len(text) < 400]
    items = [(i, " ".join(rng.sample(texts, 2))) for i in range(30)] + [(40, None), (41, "?!"), (42, "missing"), (43, "THE on the"), (43, "THE on the"),
                                                                       (None, "ndo re"), (44, "word one")]
    monkeypatch.setattr(ranking, "ITEMS_AT_ONCE", at_once)
    monkeypatch.setattr(ranking, "_CELLS", cells)
    found = ranking.rank_documents(docs, spark.createDataFrame([(i, t, "d", 0) for i, t in items], ITEMS)).collect()
    assert Counter(map(tuple, found)) == _ranked(rows, items)


def test_ranks_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "one two", "d", 0)], ITEMS)
    assert ranking.rank_documents(docs.limit(0), items).collect() == []
    assert ranking.rank_documents(docs, items.limit(0)).collect() == []
    assert ranking.rank_documents(docs, items.withColumn("text", F.lit("..."))).collect() == []


def test_shared_sums_give_back_every_item():
    rng = random.Random(1)
    items = [rng.sample(range(12), rng.randint(0, 9)) for _ in range(60)]
    steps, left = ranking.shared_sums([list(item) for item in items], 12)
    parts = [[t] for t in range(12)]
    for one, other in steps:
        parts += [parts[a] + parts[b] for a, b in zip(one, other)]
    assert [sorted(t for part in item for t in parts[part]) for item in left] == [sorted(item) for item in items]
    assert sum(map(len, left)) + sum(len(one) for one, _ in steps) < 0.7 * sum(map(len, items))


def _byte_of():
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def _aligned(rows):
    """Tokens, groups and links of every text, by loops over bytes."""
    folder, byte_of = os.environ["TOKENIZER_DIR"], _byte_of()
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    found = []
    for i, text in rows:
        text = text or ""
        a = [(t, bytes(byte_of[c] for c in a_model.id_to_token(t))) for t in a_model.encode(" " + text, add_special_tokens=False).ids]
        b = [(t, bytes([int(p[3:-1], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode())
             for t, p in ((t, b_model.id_to_piece(t)) for t in b_model.encode(text))]
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
            found.append((i, [], [], [], []))
            continue
        owner = [[t for t, (_, x) in enumerate(side) for _ in x] for side in (a, b)]
        links = sorted(set(zip(*owner)))
        groups, group = [], (set(), set())
        for at, (p, q) in enumerate(zip(*owner)):
            group[0].add(p), group[1].add(q)
            if at + 1 == len(owner[0]) or (owner[0][at + 1] != p and owner[1][at + 1] != q):
                groups.append(group)
                group = (set(), set())
        written = ";".join(",".join(str(a[t][0]) for t in sorted(g)) + "|" + ",".join(str(b[t][0]) for t in sorted(h)) for g, h in groups)
        found.append((i, a, b, [(a[p][0], b[q][0]) for p, q in links], written))
    counts = Counter(pair for *_, links, _ in found for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return Counter((i, len(a), len(b), written.count(";") + 1 if written else 0, len(links), sum(counts[p] == most[p[0]] for p in links),
                    sum(counts[p] for p in links), hashlib.sha256(written.encode()).hexdigest() if written else "")
                   for i, a, b, links, written in found)


def test_alignment_equals_loops_over_bytes(docs, rows, monkeypatch):
    monkeypatch.setattr(alignment, "_BLOCK_BYTES", 3000)
    assert Counter(map(tuple, alignment.align_tokens(docs).collect())) == _aligned(rows)


def test_alignment_of_an_empty_table(docs):
    assert alignment.align_tokens(docs.limit(0)).collect() == []
