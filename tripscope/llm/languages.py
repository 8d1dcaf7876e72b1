"""Language identification with hyperdimensional letter n-gram profiles.

Every letter has a random vector of +1 and -1. A trigram is bound from its
letters' vectors, each permuted by its place, and a text is the bundle (sum) of
its trigrams. A language's prototype is the mean of its training texts; a
document belongs to the prototype with the highest cosine.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import textblocks as tb
from tripscope.sources.tables import load_table

DIMENSIONS = 1024
UNDETERMINED = "und"
_CELLS = 1 << 22
_PARTS = 1 << 20
_WINDOW = 1 << 20  # characters
_GRAMS = 1 << 15


@lru_cache(1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool)


@lru_cache(1 << 16)
def _letter_vector(point: int) -> np.ndarray:
    return np.random.default_rng((11, point)).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def _numbered(codes: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes below ``bound``, and each code's place among them."""
    if bound > 1 << 25:
        return np.unique(codes, return_inverse=True)
    present = np.zeros(bound, bool)
    present[codes] = True
    return np.flatnonzero(present), (np.cumsum(present, dtype=np.int32) - 1)[codes]


def text_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The trigram bundle of each text (whole numbers), and its number of letters."""
    lowered = [(t or "").lower() + "\n" for t in texts.to_pylist()]
    points = np.frombuffer(("\n" + "".join(lowered)).encode("utf-32-le", "surrogatepass"), np.uint32)
    begin = np.cumsum([1, *map(len, lowered)])
    out, letters = np.zeros((len(lowered), DIMENSIONS)), np.zeros(len(lowered), np.int64)
    for low in range(1, len(points) - 1, _WINDOW):
        high = min(low + _WINDOW, len(points) - 1)
        text = np.searchsorted(begin, [low, high - 1], side="right") - 1
        part = slice(max(text[0], 0), text[1] + 1)
        _add_bundles(points[low - 1:high + 1], begin[part.start:part.stop + 1] - low + 1, out[part], letters[part])
    return out, letters


def _add_bundles(points: np.ndarray, begin: np.ndarray, out: np.ndarray, letters: np.ndarray) -> None:
    """Add the trigrams around each letter but the first and last to the text that it belongs to."""
    symbols, place = _numbered(np.where(_letters()[points], points, 0), 0x110000)
    centre = np.flatnonzero(symbols[place[1:-1]]) + 1
    width = len(symbols)
    grams, gram = _numbered((place[centre - 1].astype(np.int64) * width + place[centre]) * width + place[centre + 1],
                            width**3)
    first = np.searchsorted(centre, begin)
    letters += np.diff(first)
    owner = tb.owners(first)
    vectors = np.stack([_letter_vector(int(s)) for s in symbols])
    for start in range(0, len(grams), _GRAMS):  # as many trigrams, and texts, at once as fit in memory
        some = grams[start:start + _GRAMS]
        bound = (np.roll(vectors, 2, 1)[some // width**2] * np.roll(vectors, 1, 1)[some // width % width]
                 * vectors[some % width]).astype(np.float32)
        inside = slice(None) if len(some) == len(grams) else (gram >= start) & (gram < start + _GRAMS)
        texts, found = owner[inside], gram[inside] - start
        step = max(1, _CELLS // len(some))
        for low in range(0, len(out), step):
            rows = min(step, len(out) - low)
            part = slice(*np.searchsorted(texts, [low, low + rows]))
            counts = np.bincount((texts[part] - low) * len(some) + found[part], minlength=rows * len(some)).reshape(rows, -1)
            out[low:low + rows] += counts.astype(np.float32) @ bound


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """True for documents that no language is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def train(docs: DataFrame, docs_per_language: int = 4000) -> dict[str, tuple[np.ndarray, float]]:
    """Unit prototypes by language, from labelled documents outside the held-out fold.

    With each comes its affinity: the mean product of a training text's trigrams with it.

    At most about ``docs_per_language`` documents, chosen by a hash of their id,
    teach each label, so the work of training has a bound for each.
    """
    known = docs.where(F.col("lang").isNotNull() & ~held_out()).select("doc_id", "text", "lang")
    counts = F.broadcast(known.groupBy("lang").count())  # far smaller than the prototypes, which every task holds
    chance = F.pmod(F.xxhash64(F.lit("language"), F.col("doc_id")), F.lit(1 << 30)) / (1 << 30)

    def bundle(batches):
        for block in tb.blocks(batches):
            vectors, letters = text_vectors(block.column("text"))
            # Every text counts alike, however long; whole numbers add up exactly in any order.
            vectors = np.column_stack([np.round(vectors / np.maximum(letters, 1)[:, None] * _PARTS), letters > 0])
            names, which = np.unique(np.array(block.column("lang").to_pylist(), object), return_inverse=True)
            sums = np.zeros((len(names), DIMENSIONS + 1))
            np.add.at(sums, which, vectors)
            yield pa.RecordBatch.from_pydict({"lang": names.tolist(), "vector": list(sums)})

    sums = (known.join(counts, "lang").where(chance < docs_per_language / F.col("count")).select("doc_id", "text", "lang")
            .mapInArrow(bundle, "lang string, vector array<double>")
            .groupBy("lang").agg(vector_to_array(Summarizer.sum(array_to_vector("vector"))).alias("vector")))
    found = {r["lang"]: np.array(r["vector"]) for r in sums.collect()}
    norms = {k: np.linalg.norm(v[:-1]) for k, v in found.items()}
    return {k: (v[:-1] / norms[k], norms[k] / v[-1] / _PARTS) for k, v in sorted(found.items()) if norms[k]}


@dataclass(frozen=True)
class Prototypes:
    """Languages, their unit vectors, and the affinity of their own training texts."""

    names: list[str]
    vectors: np.ndarray
    affinity: np.ndarray

    @classmethod
    def of(cls, trained: dict[str, tuple[np.ndarray, float]]) -> Prototypes:
        return cls(list(trained), np.array([v for v, _ in trained.values()]), np.array([a for _, a in trained.values()]))

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Language, score, fit and number of letters of each text."""
        best, score, fit, letters = [UNDETERMINED] * len(texts), *np.zeros((3, len(texts)))
        if self.names:
            vectors, letters = text_vectors(texts)
            products = vectors @ self.vectors.T
            nearest, most = products.argmax(1), products.max(1)
            best = [self.names[k] if n else UNDETERMINED for k, n in zip(nearest, letters)]
            score = (most / np.maximum(np.linalg.norm(vectors, axis=1), 1)).clip(0, 1)
            fit = most / np.maximum(letters, 1) / self.affinity[nearest]
        return [pa.array(best, pa.string()), pa.array(score), pa.array(fit), pa.array(letters).cast(pa.int64())]


def identify_language(docs: DataFrame, **options) -> DataFrame:
    """Predict every document's language: ``doc_id, held_out, lang_pred, score, fit, letters``.

    ``score`` is the cosine with the nearest prototype, 0 at least. It grows with a
    text's length; ``fit`` does not: it is the text's affinity to the prototype over
    that of the training texts, about 1 for ordinary text and 0 for random letters.
    Texts that are null or hold no letter, and all texts when nothing could be
    learned, are ``und`` with score and fit 0. Repeated rows get equal answers. Very
    long texts count as a whole, and are bundled a window at a time.
    """
    model = docs.sparkSession.sparkContext.broadcast(Prototypes.of(train(docs, **options)))

    def predict(batches):
        for block in tb.blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("held_out"), *model.value.predict(block.column("text"))],
                ["doc_id", "held_out", "lang_pred", "score", "fit", "letters"])

    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        predict, "doc_id bigint, held_out boolean, lang_pred string, score double, fit double, letters bigint")


def identified_documents(docs: DataFrame, least_fit: float = 0.25, least_letters: int = 100, **options) -> DataFrame:
    """The rows of ``docs`` in a language that was learned, with ``lang`` set to it.

    Texts without letters go, and those of at least ``least_letters`` letters that
    fit no language; a shorter text is too little to reject.
    """
    model = docs.sparkSession.sparkContext.broadcast(Prototypes.of(train(docs, **options)))
    place = docs.columns.index("lang")

    def keep(batches):
        for block in tb.blocks(batches):
            if model.value.names:
                language, _, fit, letters = model.value.predict(block.column("text"))
                letters = letters.to_numpy()
                known = (letters > 0) & ((letters < least_letters) | (fit.to_numpy() >= least_fit))
                block = block.set_column(place, block.schema.field(place), language).filter(pa.array(known))
            yield block

    return docs.mapInArrow(keep, docs.schema)


def run_document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document of the ``documents`` table."""
    return identify_language(load_table(spark, tables_dir, "documents"))
