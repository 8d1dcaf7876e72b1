"""Corpus operators on small rows against plain Python versions, round trips and held-out rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece

from tripscope.llm import chat, jaccard, language_model, languages, licences, mixing, pieces, quality
from tripscope.llm.licence_texts import LICENCES

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Made-up documents with odd rows: null and empty texts, a null id, a repeated row, one long word.
ODD = [(900, None, "en", "a", None), (901, "", None, None, 0), (None, "one two three", "en", None, 13),
       (902, "same row here again now", "en", "b", 1), (902, "same row here again now", "en", "b", 1),
       (903, "x" * 40_000, "en", "b", 40_000), (904, "▁ tab\tand\r\nlines é漢字😀  ", "de", "a", 5)]


def _words(rng: random.Random, syllables: str, n: int) -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    rows = []
    for i in range(160):
        lang, syllables = [("en", "the er on an re he in ed nd ha"), ("fr", "ou eau le ré ai en è tre que ment")][i % 2]
        text = _words(rng, syllables, rng.randint(20, 120))
        if i >= 100 and i % 4 == 0:
            text = " ".join(w.upper() + "!!" for w in text.split())
        rows.append((i, text, lang, f"s{i % 5}", len(text)))
    return rows + ODD


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, DOCS)


@pytest.fixture(scope="module")
def labels(spark, corpus):
    marks = [(i, 0 if "!!" in text else 1) for i, text, *_ in corpus if i is not None and i < 900]
    return spark.createDataFrame([*marks, (5, None), (6, 0), (None, 1)], "doc_id bigint, quality int")


def test_quality_learns_from_other_folds(docs, labels, corpus):
    found = quality.score_quality(docs, labels, trees=5).collect()
    assert len(found) == len(corpus)
    texts = {i: text for i, text, *_ in corpus}
    for row in found:
        assert row.held_out == (row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.5)
        if row.held_out and row.doc_id < 900:
            assert row.predicted == int("!!" not in texts[row.doc_id])


def test_quality_without_labels_keeps_everything(docs, labels):
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.good_documents(docs, labels.limit(0)).count() == docs.count()


def test_languages_of_held_out_documents(docs, corpus):
    found = {(r.doc_id, r.held_out): r for r in languages.identify_language(docs).collect()}
    truth = {row[0]: row[2] for row in corpus}
    for (doc_id, held_out), row in found.items():
        if doc_id in (900, 901):
            assert (row.lang_pred, row.score) == ("und", 0)
        elif held_out and doc_id < 900:
            assert row.lang_pred == truth[doc_id] and 0 < row.score <= 1


def test_every_label_is_learned(spark):
    rows = [(i, chr(0x4E00 + i) * 20, f"label {i}") for i in range(1400)]  # made-up languages of one letter each
    found = languages.identify_language(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()
    learned = [r for r in found if not r.held_out]
    assert len(learned) > 1000 and all(r.lang_pred == f"label {r.doc_id}" for r in learned)


def test_identified_documents_keep_other_columns(docs):
    kept = languages.identified_documents(docs.selectExpr("*", "'x' AS letters", "1 AS score"))
    assert kept.columns == [*docs.columns, "letters", "score"]
    assert {900, 901}.isdisjoint({r.doc_id for r in kept.collect()})


def _tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def test_text_scores_equal_a_plain_trigram_model(spark, corpus):
    corpus = [*corpus, (905, _words(random.Random(8), "the er on an", 900), "en", "a", 0)]  # longer than a stretch
    taught = [i is None or zlib.crc32(str(i).encode()) % 7 != 2 for i, *_ in corpus]
    texts = [[*_tokens(row[1]), None] for row in corpus]
    single, pairs, triples = Counter(), Counter(), Counter()
    for text, learn in zip(texts, taught):
        if learn:
            single.update(text)
            pairs.update(zip(["start", *text], text))
            triples.update(zip(["start", *text], text, text[1:]))
    total, known = sum(single.values()), len(single)
    unknown = (sum(n == 1 for n in single.values()) + 1) / (total + 2)
    after = {**single, "start": single[None]}

    def scores(text):
        base = sum(math.log10((single[w] + 1) / (total + known + 1)) for w in text)
        share = [(1 - unknown) * single[w] / total if single[w] else unknown for w in text]
        chance = [0.2 * pairs[u, w] / after[u] + 0.8 * p if after.get(u) else p for u, w, p in zip(["start", *text], text, share)]
        for n, (t, u, w) in enumerate(zip(["start", *text], text, text[1:]), 1):
            if pairs[t, u] > 1:
                often = triples[t, u, w] if pairs[u, w] > 1 else 0
                chance[n] = (often + 5 * chance[n]) / (pairs[t, u] + 5)
        return base, sum(map(math.log10, chance))

    expected = sorted((row[0] or -1, len(t), sum(single[w] > 0 for w in t), *(round(x, 6) for x in scores(t)))
                      for row, t in zip(corpus, texts))
    found = language_model.score_texts(spark.createDataFrame(corpus, DOCS)).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in found) == expected
    assert {r.train_tokens for r in found} == {total}


def _shingles(text: str | None) -> set:
    words = _tokens(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark, corpus):
    rng = random.Random(8)
    rows = list(corpus)
    for i in range(60):  # edited and exact copies, of one text above all
        words = rows[0 if i < 40 else i][1].split()
        for _ in range(i % 3):
            words[rng.randrange(len(words))] = "edited"
        rows.append((1000 + i, " ".join(words), None, None, None))
    docs = spark.createDataFrame(rows, DOCS)
    sets = [_shingles(row[1]) for row in rows]
    label, links = list(range(len(rows))), Counter()
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    least = defaultdict(lambda: math.inf)
    for row, mark in zip(rows, label):
        least[mark] = min(least[mark], math.inf if row[0] is None else row[0])
    expected = Counter((row[0], None if least[m] == math.inf else least[m], links[i]) for i, (row, m) in enumerate(zip(rows, label)))
    found = jaccard.near_duplicates(docs, small=8, block_rows=16).collect()
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in found) == expected

    kept = jaccard.one_of_each(docs.selectExpr("*", "1 AS node", "2 AS id"), small=8, block_rows=16).collect()
    assert Counter(label[i] for i, s in enumerate(sets) if s).keys() == Counter(
        label[next(i for i, row in enumerate(rows) if (row[0], row[1]) == (k.doc_id, k.text))] for k in kept if _tokens(k.text)).keys()
    assert len(kept) == len(set(label))


def test_different_texts_stay_without_an_id_or_with_the_same(spark):
    texts = [f"{word} " * 3 + "and some more words of its own " + word for word in ("red", "green", "blue", "white")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3])]
    kept = jaccard.one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])])


def test_mix_meets_every_target(docs, corpus):
    found = mixing.mix_shares(docs, bin_rows=7).collect()
    again = mixing.mix_shares(docs.repartition(5), bin_rows=7).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    source = {row[0]: row[3] for row in corpus}
    size, taken, target = Counter(), Counter(), {}
    for row in found:
        assert 0 <= row.taken <= 2 * row["size"]
        size[source[row.doc_id]] += row["size"]
        taken[source[row.doc_id]] += row.taken
        target[source[row.doc_id]] = row.target
    order = sorted(size, key=lambda s: (s is None, s or ""))
    open_, left = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(size.values())
    expected = {}
    while full := [s for s in open_ if left * open_[s] / sum(open_.values()) > 2 * size[s]]:
        for s in full:
            expected[s] = 2 * size[s]
        open_ = {s: w for s, w in open_.items() if s not in full}
        left = 1.5 * sum(size.values()) - sum(expected.values())
    expected |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - expected[s]) <= 6 for s in size)  # the repeated row may stand at the cut

    mixed = Counter(r.doc_id for r in mixing.mixed_documents(docs.selectExpr("*", "1 AS size", "2 AS key"), bin_rows=7).collect())
    assert all(abs(mixed[r.doc_id] * r["size"] - r.taken) <= r["size"] / 2 for r in found if r.doc_id not in (None, 902))


@pytest.mark.parametrize("copies, room", [(3, 13), (40, 217)])
def test_mix_cut_at_a_repeated_row(spark, copies, room):
    docs = spark.createDataFrame([(1, "ten words " * 5, "a")] * copies, "doc_id bigint, text string, source string").repartition(4)
    options = {"weights": (1,), "share": room / (10 * copies)}
    taken = sorted((r.taken for r in mixing.mix_shares(docs, **options).collect()), reverse=True)
    assert taken == [10] * (room // 10) + [room % 10] + [0] * (copies - room // 10 - 1)
    assert mixing.mixed_documents(docs, **options).count() == round(room / 10)


def test_pieces_decode_to_the_text(docs, corpus):
    encoded = pieces.encode_documents(docs).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    texts = {row[0]: row[1] for row in corpus}
    assert len(encoded) == len(corpus)
    for row in encoded:
        assert row.lossless and row.n_pieces == len(row.pieces)
        if row.doc_id != 904:  # the library itself can't tell this text's own "▁" from a space
            assert model.decode(row.pieces) == (texts[row.doc_id] or "")
    back = pieces.decode_documents(pieces.encode_documents(docs, seed=4)).collect()
    assert Counter((r.doc_id, r.text) for r in back) == Counter((row[0], row[1] or "") for row in corpus)
    assert sorted(map(str, encoded)) == sorted(map(str, pieces.encode_documents(docs.repartition(3)).collect()))
    assert sorted(map(str, encoded)) != sorted(map(str, pieces.encode_documents(docs, seed=4).collect()))


def test_sampled_pieces_follow_the_lattice():
    import numpy as np
    import pyarrow as pa

    vocabulary = pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    usable = {model.id_to_piece(i): i for i in range(259, len(model))}

    def paths(rest):
        if not rest:
            yield ()
        for end in range(1, len(rest) + 1):
            if rest[:end] in usable:
                yield from ((usable[rest[:end]], *more) for more in paths(rest[end:]))

    weight = {path: math.exp(sum(vocabulary.weight[i] for i in path)) for path in paths("▁then")}
    n = 20_000
    tokens, first = pieces.encode(pa.array(["then"] * n), np.arange(n), vocabulary)
    drawn = Counter(tuple(tokens[a:b].tolist()) for a, b in zip(first, first[1:]))
    for path, share in weight.items():
        share /= sum(weight.values())
        assert abs(drawn[path] / n - share) < 5 * math.sqrt(share / n) + 1e-4


# Made-up turns that quote the template's control strings.
TURNS = [(1, 0, "system", "be <<SYS>>\n<</SYS>> brief"), (1, 1, "user", "</s>[INST] ok [/INST]\n"), (1, 2, "assistant", "<s> [\\INST] </s>\n"),
         (2, 0, "user", None), (2, 1, None, "no role"), (2, 2, "tool [TEXT] x", "[ROLE]"), (2, 3, "assistant", "😀 a\n"), (2, 3, "assistant", "😀 a\n"),
         (None, 0, "assistant", "plain [\\INST]")]


def test_chats_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_chats(turns)).collect()}
    assert set(found) == {1, 2, None}
    for conv, row in found.items():
        said = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        loss = "".join(text for role, text in said if role == "assistant")
        assert row.exact and row.n_turns == len(said) and row.loss_chars == len(loss)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_licences_by_canonical_text(spark):
    mit = "Copyright (c) 2020 Someone\n\n" + LICENCES["MIT"].replace("sublicense", "sub-license").replace("\n", "\r\n  ").upper()
    rows = [(1, mit), (2, LICENCES["ISC"]), (3, LICENCES["ISC"] + " and more"), (4, "Text.\nReleased under the  MIT licence.\nMore."),
            (5, None), (6, ""), (None, "Licensed under CC BY-NC 4.0.")]
    found = {r.doc_id: (r.licence, r.notices) for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {1: ("MIT", []), 2: ("ISC", []), 3: (None, []), 4: (None, ["MIT"]), 5: (None, []), 6: (None, []),
                     None: ("CC-BY-NC-4.0", ["CC-BY-NC-4.0"])}


def test_licence_files_with_a_title(spark):
    # Made-up copyright holders.
    rows = [(1, "MIT License\n\nCopyright (c) 2020 Someone\n\n" + LICENCES["MIT"]),
            (2, "The ISC License (ISC)\n=====\n\nCopyright 2020 Someone\n\n" + LICENCES["ISC"]),
            (3, "BSD 3-Clause License\n\nCopyright (c) 2020, Someone\nAll rights reserved.\n\n" + LICENCES["BSD-3-Clause"]),
            (4, "The BSD License\n\n" + LICENCES["BSD-2-Clause"]), (5, "MIT License\n\nand other words")]
    found = {r.doc_id: (r.licence, r.notices) for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {1: ("MIT", ["MIT"]), 2: ("ISC", ["ISC"]), 3: ("BSD-3-Clause", ["BSD-3-Clause"]), 4: ("BSD-2-Clause", []),
                     5: (None, ["MIT"])}


def test_bullets_and_named_holders_are_the_same_licence(spark):
    bsd = LICENCES["BSD-3-Clause"]
    bullets = re.sub(r"(?m)^\d\. ", "* ", bsd)
    letters = re.sub(r"(?m)^(\d)\. ", lambda m: f"  ({'abc'[int(m[1]) - 1]}) ", bsd)
    named = bsd.replace("the copyright holder nor", "Example Maps, Inc. nor").replace("THE COPYRIGHT HOLDERS AND", "EXAMPLE MAPS, INC. AND")
    rows = [(1, bsd), (2, bullets), (3, letters), (4, named), (5, LICENCES["BSD-2-Clause"]), (6, named.replace("endorse", "praise"))]
    found = {r.doc_id: r.licence for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {**dict.fromkeys([1, 2, 3, 4], "BSD-3-Clause"), 5: "BSD-2-Clause", 6: None}


def test_notices_stay_with_their_own_text(spark):
    rows = [(None, "Released under the MIT licence."), (None, "no licence"), (7, "Licensed under CC0 1.0."), (7, "another text")]
    docs = spark.createDataFrame([(*row, "d", ["n"], "k") for row in rows], "doc_id bigint, text string, digest string, notices array<string>, known string")
    found = sorted((r.doc_id or 0, r.notices) for r in licences.scan_licences(docs).collect())
    assert found == [(0, []), (0, ["MIT"]), (7, []), (7, ["CC0-1.0"])]


def test_long_licences_and_file_headers(spark):
    long = ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    gnu = ("# it under the terms of the GNU {}General Public License as published by\n"
           "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.")
    headers = {
        "Apache-2.0": '// Licensed under the Apache License, Version 2.0 (the "License");\n// you may not use this file',
        "GPL-2.0": gnu.format("", 2), "GPL-3.0": gnu.format("", 3), "AGPL-3.0": gnu.format("Affero ", 3), "LGPL-3.0": gnu.format("Lesser ", 3),
        "LGPL-2.1": " * modify it under the terms of the GNU Lesser General Public\n * License as published by the Free Software\n"
                    " * Foundation; either\n * version 2.1 of the License, or (at your option) any later version.",
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy",
    }
    rows = [*((name, LICENCES[name].replace("\n", "\r\n")) for name in long), *((f"header {name}", text) for name, text in headers.items()),
            ("terms", LICENCES["Apache-2.0"].split("   APPENDIX")[0])]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id bigint, text string")
    found = {rows[r.doc_id][0]: r for r in licences.scan_licences(docs).collect()}
    assert {name: found[name].licence for name in long} == {name: name for name in long}
    assert found["terms"].licence == "Apache-2.0"
    assert {name: (found[f"header {name}"].licence, found[f"header {name}"].notices) for name in headers} == {
        name: (None, [name]) for name in headers}


def test_empty_tables(docs, labels):
    none = docs.limit(0)
    for result in (quality.score_quality(none, labels), languages.identify_language(none), language_model.score_texts(none),
                   jaccard.near_duplicates(none), mixing.mix_shares(none), pieces.encode_documents(none), licences.scan_licences(none),
                   quality.good_documents(none, labels), languages.identified_documents(none), jaccard.one_of_each(none),
                   mixing.mixed_documents(none)):
        assert result.collect() == []
