"""Very long texts are taken in parts, which must not change any result."""

import random

import numpy as np
import pyarrow as pa

from tripscope.llm import languages
from tripscope.llm import textblocks as tb


def test_bundles_do_not_depend_on_the_window(monkeypatch):
    rng = random.Random(4)
    texts = pa.array(["".join(rng.choices("abc dé漢字 \n", k=n)) for n in (0, 1, 2, 700, 90, 0, 333)] + [None, "Z"])
    vectors, letters = languages.text_vectors(texts)
    monkeypatch.setattr(languages, "_WINDOW", 50)
    monkeypatch.setattr(languages, "_GRAMS", 7)
    again, letters_again = languages.text_vectors(texts)
    assert np.array_equal(vectors, again) and np.array_equal(letters, letters_again)
    assert letters.tolist() == [sum(map(str.isalpha, t or "")) for t in texts.to_pylist()]


def test_word_hashes_of_a_long_text_equal_those_of_its_words():
    words = [f"w{n % 90_001}" for n in range(800_000)]
    hashes, first = tb.word_hashes(*tb.text_bytes(pa.array([" ".join(words)])))
    alone, _ = tb.word_hashes(*tb.text_bytes(pa.array(words[:90_001])))
    assert first.tolist() == [0, len(words)]
    assert np.array_equal(hashes, np.resize(alone, len(words)))
