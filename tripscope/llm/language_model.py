"""Language-model scores of texts: a weighted backoff automaton of word trigrams.

The model is as large as the corpus, so no task holds all of it. Documents are
packed into blocks of token numbers. Each block sends its distinct words and word
pairs to buckets by hash, which add up the counts of all blocks and send them back.
Triples follow in the same way, but only those whose two pairs both occur repeatedly;
the others can't. From these a block builds the part of the automaton that its texts
can reach: a state for each repeated pair and each word, an arc for each word seen
after it in training, and failure arcs from pairs to words and from words to the root,
which knows single words. All texts of a block then walk it in step.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import textblocks as tb
from tripscope.llm.links import sorted_groups
from tripscope.session import run_folder
from tripscope.sources.sinks import write_parquet
from tripscope.sources.tables import load_table

_END, _START = np.uint64(1), np.uint64(2)
_BUCKET_BYTES = 8 << 20
_BLOCK_BYTES = 2 << 20
_STRETCH = 256  # tokens of a text that are scored one after another
_PAIR_BITS = 32  # of a pair's hash within its bucket, which holds a few million at most
_WORD_BITS = ~np.uint64(0xFF)  # 56 bits tell words apart; zeros take no room
_BLOCK = "block bigint, doc_ids array<bigint>, held_out array<boolean>, lengths array<int>, words binary, tokens binary"
_MESSAGES = "block bigint, words_in int, bucket int, hashes binary, counts binary"
_COUNTS = "block bigint, words_in int, bucket int, counts binary"


def held_out(folds: int = 7, fold: int = 2) -> Column:
    """True for documents that no count is taken from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers byte plane by byte plane, compressed; the first bytes are the number of planes and of numbers."""
    planes = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    flat = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :planes].T)
    return bytes([planes]) + len(numbers).to_bytes(4, "little") + pa.compress(flat, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    planes, length = packed[0], int.from_bytes(packed[1:5], "little")
    flat = pa.decompress(memoryview(packed)[5:], planes * length, "zstd")
    numbers = np.zeros((length, 8), np.uint8)
    numbers[:, :planes] = np.frombuffer(flat, np.uint8).reshape(planes, length).T
    return numbers.view("<u8").ravel()


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """As ``np.unique``, but sorts, which is several times faster here than hashing."""
    ordered = np.sort(numbers)
    return ordered[np.diff(ordered, prepend=-1) != 0]


def _steps(ordered: np.ndarray) -> np.ndarray:
    return np.diff(ordered, prepend=np.uint64(0))


def _tokenised(docs: DataFrame) -> DataFrame:
    """Blocks of documents as numbers of words in the block's own sorted list of word hashes."""
    def tokenise(batches):
        task = TaskContext.get().partitionId() << 32
        for number, block in enumerate(tb.blocks(batches, target=_BLOCK_BYTES)):
            hashes, first = tb.word_hashes(*tb.text_bytes(block.column("text")))
            sequence = np.full(len(hashes) + block.num_rows, _END)
            sequence[np.arange(len(hashes)) + tb.owners(first)] = hashes & _WORD_BITS
            words, tokens = np.unique(sequence, return_inverse=True)
            yield pa.RecordBatch.from_pydict({
                "block": [task + number], "doc_ids": [block.column("doc_id").to_pylist()], "held_out": [block.column("held_out").to_pylist()],
                "lengths": [(np.diff(first) + 1).astype(np.int32)], "words": [_pack(_steps(words))], "tokens": [_pack(tokens)]})

    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(tokenise, _BLOCK)


class _Block:
    """A block's texts, and its distinct pairs of a state and the word that follows."""

    def __init__(self, row: dict, buckets: int):
        self.lengths = np.array(row["lengths"])
        self.words, self.tokens = np.cumsum(_unpack(row["words"]), dtype=np.uint64), _unpack(row["tokens"]).astype(np.int64)
        self.start = len(self.words)  # the state before a text's first word
        before = np.r_[self.start, self.tokens[:-1]]
        before[np.cumsum(self.lengths)[:-1]] = self.start
        self.sequence = before * (self.start + 1) + self.tokens
        self.pairs = _distinct(self.sequence)
        state, word = np.divmod(self.pairs, self.start + 1)
        hashes = tb.mix(np.r_[self.words, _START][state] * np.uint64(0x9E3779B97F4A7C15) + self.words[word])
        self.shift = np.uint64(64 - _pair_bits(buckets))
        self.order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[self.order] >> self.shift
        self.pair_hashes = hashes

    def taught(self, held_out: list[bool]) -> np.ndarray:
        """Which tokens belong to training texts."""
        return np.repeat(~np.array(held_out, bool), self.lengths)

    def add_triples(self, pairs: np.ndarray) -> None:
        """Find the distinct triples that may occur repeatedly, given how often each pair does.

        ``triple_sequence`` holds, for each token, the pair before it and the token itself, or -1.
        """
        pair = np.searchsorted(self.pairs, self.sequence)
        often = pairs[pair] > 1
        often[1:] &= often[:-1].copy()
        often[np.cumsum(self.lengths) - self.lengths] = False
        at = np.flatnonzero(often)
        self.triple_sequence = np.full(len(pair), -1)
        self.triple_sequence[at] = pair[at - 1] * (self.start + 1) + self.tokens[at]
        self.triples = _distinct(self.triple_sequence[at])
        before, word = np.divmod(self.triples, self.start + 1)
        hashes = tb.mix(self.pair_hashes[before] * np.uint64(0x9E3779B97F4A7C15) + self.words[word]) >> self.shift
        self.triple_order = np.argsort(hashes, kind="stable")
        self.triple_hashes = hashes[self.triple_order]


def _pair_bits(buckets: int) -> int:
    return min(64, _PAIR_BITS + buckets.bit_length())


def _bucket(hashes: np.ndarray, bits: int, buckets: int) -> np.ndarray:
    """Equal ranges of hashes, in order."""
    top = hashes >> np.uint64(bits - 24)
    return (top * np.uint64(buckets) >> np.uint64(24)).astype(np.int64)


def _messages(row: dict, words_in: int, hashes: np.ndarray, counts: np.ndarray, bits: int, buckets: int) -> pa.RecordBatch:
    """A block's hashes, in order, with their training counts, cut by bucket."""
    cuts = np.searchsorted(_bucket(hashes, bits, buckets), np.arange(buckets + 1))
    parts = [(b, s, e) for b, (s, e) in enumerate(zip(cuts, cuts[1:])) if e > s]
    return pa.RecordBatch.from_arrays(
        [pa.array([row["block"]] * len(parts), pa.int64()), pa.array([words_in] * len(parts), pa.int32()),
         pa.array([b for b, _, _ in parts], pa.int32()), pa.array([_pack(_steps(hashes[s:e])) for _, s, e in parts], pa.binary()),
         pa.array([_pack(counts[s:e]) for _, s, e in parts], pa.binary())],
        ["block", "words_in", "bucket", "hashes", "counts"])


def _add_up(sent: DataFrame) -> DataFrame:
    """Replace the counts of every message by those over all blocks; with each bucket's totals for single words."""
    def add(batches):
        for group in sorted_groups(batches, "place"):
            hashes = [np.cumsum(_unpack(h), dtype=np.uint64) for h in group.column("hashes").to_pylist()]
            distinct, which = np.unique(np.concatenate(hashes), return_inverse=True)
            counts = np.concatenate([_unpack(c) for c in group.column("counts").to_pylist()])
            totals = np.bincount(which, weights=counts, minlength=len(distinct)).astype(np.int64)
            sums = np.zeros((3, group.num_rows), np.int64)
            if group.column("words_in")[0].as_py() == 1:
                sums[:, 0] = totals.sum(), np.count_nonzero(totals), np.count_nonzero(totals == 1)
            parts = np.split(totals[which], np.cumsum([len(h) for h in hashes])[:-1])
            yield pa.RecordBatch.from_arrays(
                [*(group.column(c).combine_chunks() for c in ("block", "words_in", "bucket")),
                 pa.array([_pack(p) for p in parts], pa.binary()), *map(pa.array, sums)],
                ["block", "words_in", "bucket", "counts", "tokens", "known", "once"])

    return (sent.withColumn("place", F.col("bucket") * 4 + F.col("words_in")).repartition("place").sortWithinPartitions("place")
            .mapInArrow(add, f"{_COUNTS}, tokens bigint, known bigint, once bigint"))


def _count(blocks: DataFrame, buckets: int) -> DataFrame:
    """Training counts, over all blocks, of each block's words and pairs."""
    def send(batches):
        for batch in batches:
            for place in range(batch.num_rows):
                row = batch.slice(place, 1).to_pylist()[0]
                block = _Block(row, buckets)
                taught = block.taught(row["held_out"])
                single = np.bincount(block.tokens[taught], minlength=len(block.words))
                pairs = np.bincount(np.searchsorted(block.pairs, block.sequence[taught]), minlength=len(block.pairs))
                yield _messages(row, 1, block.words, single, 64, buckets)
                yield _messages(row, 2, block.hashes, pairs[block.order], _pair_bits(buckets), buckets)

    return _add_up(blocks.mapInArrow(send, _MESSAGES))


def _with_counts(blocks: DataFrame, *counts: DataFrame) -> DataFrame:
    """Blocks and the counts sent back to them, partitioned and sorted by block, for ``_counted``."""
    parts = blocks.withColumns({"words_in": F.lit(0), "bucket": F.lit(0)})
    for found in counts:
        parts = parts.unionByName(found.select("block", "words_in", "bucket", "counts"), allowMissingColumns=True)
    return parts.repartition("block").sortWithinPartitions("block", "words_in", "bucket")


def _counted(batches, buckets: int):
    """Each block with the counts of its words, pairs and, if they were sent, triples."""
    for group in sorted_groups(batches, "block"):
        row = group.slice(0, 1).to_pylist()[0]
        block = _Block(row, buckets)
        words_in = group.column("words_in").to_numpy()
        single, second, third = (
            np.concatenate([np.zeros(0, np.int64), *(_unpack(c).astype(np.int64) for c in
                                                     group.filter(pa.array(words_in == n)).column("counts").to_pylist())]) for n in (1, 2, 3))
        pairs = np.empty(len(block.pairs), np.int64)
        pairs[block.order] = second
        block.add_triples(pairs)
        triples = np.zeros(len(block.triples), np.int64)
        triples[block.triple_order[:len(third)]] = third
        yield row, block, single, pairs, triples


def _count_triples(counted: DataFrame, buckets: int) -> DataFrame:
    """Training counts, over all blocks, of each block's triples whose pairs both occur repeatedly."""
    def send(batches):
        for row, block, *_ in _counted(batches, buckets):
            found = block.triple_sequence[block.taught(row["held_out"])]
            counts = np.bincount(np.searchsorted(block.triples, found[found >= 0]), minlength=len(block.triples))
            yield _messages(row, 3, block.triple_hashes, counts[block.triple_order], _pair_bits(buckets), buckets)

    return _add_up(counted.mapInArrow(send, _MESSAGES))


class Automaton:
    """States for repeated pairs and for words, arcs for what followed them in training, and failure arcs.

    The probability of a word mixes its share after the state's words with its
    probability one state down: an arc holds the mixture, and the failure arc the weight
    of the latter. After a word that weight is ``backoff``; after a pair seen n times it
    is prior / (n + prior), so that frequent pairs are trusted more. Unknown words are
    one event; its share is that of words seen once.
    """

    def __init__(self, block: _Block, single: np.ndarray, pairs: np.ndarray, triples: np.ndarray, tokens: int, once: int,
                 backoff: float, prior: float):
        width = block.start + 1
        unknown = (once + 1) / (tokens + 2) if tokens else 1.0
        share = np.where(single > 0, (1 - unknown) * single / max(tokens, 1), unknown)
        after = np.r_[single, single[block.words == _END].sum()]  # every text has one start and one end
        state, word = np.divmod(block.pairs, width)
        seen = np.minimum(pairs, np.minimum(after[state], single[word]))  # in case two pairs share a hash
        chance = (1 - backoff) * seen / np.maximum(after[state], 1) + np.where(after[state] > 0, backoff, 1) * share[word]

        known = triples > 0
        before, last = np.divmod(block.triples[known], width)
        lower = np.searchsorted(block.pairs, word[before] * width + last)
        longer = (np.minimum(triples[known], pairs[before]) + prior * chance[lower]) / (pairs[before] + prior)

        # States are words, the start, and then pairs. Arcs are sorted by state and word.
        self.start = block.start
        self.arcs = np.r_[block.pairs[seen > 0], width * width + block.triples[known]]
        self.weights = np.log10(np.r_[chance[seen > 0], longer])
        self.targets = np.r_[np.where(pairs > 1, width + np.arange(len(pairs)), word)[seen > 0], width + lower]
        self.fail = np.log10(np.r_[np.where(after > 0, backoff, 1), prior / (pairs + prior)])
        self.shorter = np.r_[np.zeros(width, np.int64), word]
        self.root = np.log10(share)

    def _arc(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The arc for each state and word, or -1."""
        if not len(self.arcs):
            return np.full(len(state), -1)
        sought = state * (self.start + 1) + word
        arc = np.minimum(np.searchsorted(self.arcs, sought), len(self.arcs) - 1)
        return np.where(self.arcs[arc] == sought, arc, -1)

    def scores(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log-probability of each text.

        All texts go one word further at a time. Long ones are cut into stretches, each of
        which begins in the state that the two words before it lead to.
        """
        stretches = -(-lengths // _STRETCH)
        text = np.repeat(np.arange(len(lengths)), stretches)
        nth = np.arange(len(text)) - (np.cumsum(stretches) - stretches)[text]
        left = lengths[text] - nth * _STRETCH
        order = np.argsort(-left, kind="stable")
        text, nth, left = text[order], nth[order], left[order]
        at = (np.cumsum(lengths) - lengths)[text] + nth * _STRETCH

        states, later = np.full(len(text), self.start), np.flatnonzero(nth)
        arc = self._arc(tokens[at[later] - 2], tokens[at[later] - 1])
        states[later] = tokens[at[later] - 1]
        states[later[arc >= 0]] = self.targets[arc[arc >= 0]]
        total = np.zeros(len(text))
        live = np.searchsorted(-left, -np.arange(min(_STRETCH, left.max(initial=0))), side="left")
        for step, some in enumerate(live):
            word, state, sums = tokens[at[:some] + step], states[:some], total[:some]
            arc = self._arc(state, word)
            failed = np.flatnonzero((arc < 0) & (state > self.start))
            if len(failed):  # from a pair to its last word
                sums[failed] += self.fail[state[failed]]
                state[failed] = self.shorter[state[failed]]
                arc[failed] = self._arc(state[failed], word[failed])
            found, failed = np.flatnonzero(arc >= 0), np.flatnonzero(arc < 0)
            sums[failed] += self.fail[state[failed]] + self.root[word[failed]]
            state[failed] = word[failed]
            sums[found] += self.weights[arc[found]]
            state[found] = self.targets[arc[found]]
        return np.bincount(text, weights=total, minlength=len(lengths))


def score_texts(docs: DataFrame, backoff: float = 0.8, prior: float = 5.0) -> DataFrame:
    """Log10 probabilities of every document's text under a trigram and an add-one unigram model.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are the words between ASCII white space, A-Z in lower case, and an end. Both
    models learn from all documents outside the held-out fold, and both see unknown words
    as one event. ``backoff`` and ``prior`` are the weights of shorter contexts, see
    ``Automaton``. A null text is empty: it has the end alone. Repeated rows count as
    often as they occur. A very long text is a block of its own.
    """
    folder = run_folder(docs.sparkSession, "language-model")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(8, size // _BUCKET_BYTES)
    blocks = write_parquet(_tokenised(docs), f"{folder}/blocks")
    counts = write_parquet(_count(blocks, buckets), f"{folder}/counts")
    tokens, known, once = (x or 0 for x in counts.agg(F.sum("tokens"), F.sum("known"), F.sum("once")).first())
    longer = _count_triples(_with_counts(blocks, counts.where("words_in = 2")), buckets)

    def score(batches):
        for row, block, single, pairs, triples in _counted(batches, buckets):
            first = np.cumsum(block.lengths) - block.lengths
            base = np.log10((single + 1) / (tokens + known + 1))
            automaton = Automaton(block, single, pairs, triples, tokens, once, backoff, prior)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["held_out"]), pa.array(block.lengths.astype(np.int64)),
                 pa.array(np.add.reduceat((single > 0)[block.tokens].astype(np.int64), first)),
                 pa.array(np.full(len(first), tokens)), pa.array(np.add.reduceat(base[block.tokens], first)),
                 pa.array(automaton.scores(block.tokens, block.lengths))],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return _with_counts(blocks, counts, longer).mapInArrow(
        score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
               "base_score double, score double")


def run_text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document of the ``documents`` table."""
    return score_texts(load_table(spark, tables_dir, "documents"))
