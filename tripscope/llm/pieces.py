"""SentencePiece encoding with sampled segmentations, and lossless decoding.

A text's possible segmentations form a lattice. Forward filtering sums the
weights of all paths to each position; backward sampling then draws one path
from the end, with random numbers that depend only on the row's key. No piece
crosses the start of a run of spaces, so the lattice falls apart into words and
each distinct word of a block of texts is filtered once.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tripscope.llm import textblocks as tb
from tripscope.sources.tables import load_table

MODEL_FILE = "piece_bpe_32k.model"
_SPACE, _MARK, _NEVER = 0x20, 0x2581, 0x110000
_SLOT_BITS = 19


def _slot(keys: np.ndarray, probe: int) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64) + probe) & (
        (1 << _SLOT_BITS) - 1)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as a letter tree in arrays, their weights, and the bytes each id stands for."""

    edges: np.ndarray      # hash table of node << 21 | code point
    children: np.ndarray   # the node that each edge leads to, or 0
    probes: int            # slots to look at until an edge is found or known to be absent
    piece: np.ndarray      # the piece that ends at each node, or -1
    weight: np.ndarray     # log-probability of each id
    byte_ids: np.ndarray   # the id of each byte
    spelled: np.ndarray    # the bytes of all ids, one after another
    spelled_at: np.ndarray # where each id's bytes begin
    longest: int           # characters of the longest piece

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a model file.

        Unigram models bring log-probabilities. BPE models bring merge ranks; their
        pieces are weighted by Zipf's law. Pieces that hold a space after another
        character take no part, since they would cross words.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        scores = np.array([model.get_score(i) for i in range(size)])
        byte_ids, normal, spelled = np.zeros(256, np.int64), [], []
        for i in range(size):
            text = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(text[3:5], 16)] = i
                spelled.append(bytes([int(text[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                spelled.append(b"")
            else:
                spelled.append(text.replace(chr(_MARK), " ").encode())
                if chr(_MARK) not in text.lstrip(chr(_MARK)):
                    normal.append((i, text))
        if len(set(byte_ids)) < 256:
            raise ValueError(f"{path} has no piece for every byte, so some texts could not be decoded")
        ranked = bool((scores == np.round(scores)).all())
        weight = scores
        if ranked:
            zipf = 1 / np.arange(1, len(normal) + 1)
            weight = np.zeros(size)
            weight[[i for i, _ in normal]] = np.log(zipf / zipf.sum())

        nodes: dict[tuple[int, int], int] = {}
        piece = [-1]
        for i, text in normal:
            node = 0
            for letter in map(ord, text):
                node = nodes.setdefault((node, letter), len(piece))
                if node == len(piece):
                    piece.append(-1)
            piece[node] = i
        keys = np.array([node << 21 | letter for node, letter in nodes], np.uint64)
        children = np.fromiter(nodes.values(), np.int32)
        edges, table, probes = np.zeros(1 << _SLOT_BITS, np.uint64), np.zeros(1 << _SLOT_BITS, np.int32), 0
        while len(keys):  # the first edge to want a free slot gets it, the others try the next one
            slot = _slot(keys, probes)
            free = np.flatnonzero(table[slot] == 0)
            won = free[np.unique(slot[free], return_index=True)[1]]
            edges[slot[won]], table[slot[won]] = keys[won], children[won]
            keys, children, probes = np.delete(keys, won), np.delete(children, won), probes + 1
        return cls(edges, table, probes, np.array(piece), weight, byte_ids,
                   np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)]),
                   max(len(text) for _, text in normal))

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The node that each symbol leads to, or 0."""
        keys = (nodes.astype(np.uint64) << np.uint64(21)) | symbols
        slot = _slot(keys, 0)
        found = np.where(self.edges[slot] == keys, self.children[slot], 0)
        left = np.flatnonzero((found == 0) & (self.children[slot] != 0))
        for probe in range(1, self.probes):
            slot = _slot(keys[left], probe)
            found[left] = np.where(self.edges[slot] == keys[left], self.children[slot], 0)
            left = left[(found[left] == 0) & (self.children[slot] != 0)]
        return found


@dataclass(frozen=True)
class _Lattice:
    """Pieces between the positions of some words; a word of n characters has n + 1 positions."""

    piece: np.ndarray   # [end, longest - length]: the piece there, or one of the two ids after the last
    chance: np.ndarray  # [end, longest - length]: share of the paths to a position that end in a piece so long or longer
    points: np.ndarray  # the code point after each position


def _filter(points: np.ndarray, first: np.ndarray, vocabulary: Vocabulary) -> _Lattice:
    """Forward filtering of words, given all their code points and where each word begins."""
    spelled, absent = len(vocabulary.weight), len(vocabulary.weight) + 1
    weight = np.r_[vocabulary.weight, vocabulary.weight.min() - 5, -np.inf].astype(np.float32)
    words = len(first) - 1
    at = np.arange(len(points)) + tb.owners(first)
    letters = np.zeros(len(points) + words, np.uint32)
    letters[at] = points
    symbols = np.full(len(letters) + 1, _NEVER + 1, np.uint64)  # after each word stands a symbol that no piece has
    symbols[at] = np.where(points == _MARK, _NEVER, np.where(points == _SPACE, _MARK, points))

    piece = np.full((len(letters), vocabulary.longest), absent, np.int32)
    start, node, last = at, np.zeros(len(at), np.int32), vocabulary.longest - 1
    for length in range(vocabulary.longest):
        node = vocabulary.step(node, symbols[start + length])
        alive = np.flatnonzero(node)
        start, node = start[alive], node[alive]
        found = vocabulary.piece[node]
        ends = np.flatnonzero(found >= 0)
        piece[start[ends] + length + 1, last - length] = found[ends]
    alone = piece[at + 1, last]
    piece[at + 1, last] = np.where(alone == absent, spelled, alone)

    begin = first[:-1] + np.arange(words)
    place = np.arange(len(letters)) - np.repeat(begin, np.diff(first) + 1)
    order = np.argsort(place.astype(np.int16 if place.max(initial=0) < 2**15 else np.int64), kind="stable")
    bounds = np.cumsum(np.bincount(place))
    reach = np.zeros(len(letters), np.float32)
    chance = np.zeros((len(letters), vocabulary.longest), np.float32)
    for step, (low, high) in enumerate(zip(bounds, bounds[1:]), 1):
        end, most = order[low:high], min(step, vocabulary.longest)
        value = weight[piece[end, vocabulary.longest - most:]] + reach[end[:, None] - np.arange(most, 0, -1)]
        top = value.max(1)
        upto = np.cumsum(np.exp(value - top[:, None]), 1)
        reach[end] = top + np.log(upto[:, -1])
        chance[end, vocabulary.longest - most:] = upto / upto[:, -1:]
    chance[:, -1] = 2
    return _Lattice(piece, chance, letters)


def _spell_out(tokens: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters that no piece spells by their UTF-8 bytes' ids; also how many ids each token became."""
    point = np.where(tokens < 0, -1 - tokens, 0)
    width = 1 + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000)
    if not (tokens < 0).any():
        return tokens, width
    wide = np.repeat(width, width)
    nth = np.arange(len(wide)) - np.repeat(np.cumsum(width) - width, width)
    tokens, point = np.repeat(tokens, width), np.repeat(point, width)
    bits = point >> (6 * (wide - 1 - nth))
    lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[wide]
    byte = np.where(nth > 0, 0x80 | (bits & 0x3F), lead | bits)
    return np.where(tokens < 0, vocabulary.byte_ids[byte & 0xFF], tokens), width


def encode(texts: pa.Array, keys: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Sampled piece ids of all texts, and where each text's ids begin.

    As SentencePiece does, a text that isn't empty gets a space before it.
    """
    texts = pc.fill_null(texts, "")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    data, offsets = tb.text_bytes(texts)
    space = data == _SPACE
    starts_word = np.zeros(len(data) + 1, bool)
    starts_word[:-1] = space & np.r_[True, ~space[:-1]]
    starts_word[offsets] = True
    starts = np.flatnonzero(starts_word[:-1])
    ends = np.r_[starts[1:], len(data)][:len(starts)]
    _, example, which = np.unique(tb.span_hashes(data, starts, ends), return_index=True, return_inverse=True)

    size = (ends - starts)[example]
    first = np.r_[0, np.cumsum(size)]
    own = data[np.repeat(starts[example] - first[:-1], size) + np.arange(first[-1])]
    letters = np.r_[0, np.cumsum((own & 0xC0) != 0x80)]
    points = np.frombuffer(own.tobytes().decode().encode("utf-32-le"), np.uint32)
    lattice = _filter(points, letters[first], vocabulary)

    of_text = np.searchsorted(starts, offsets)
    doc = tb.owners(of_text)
    base = tb.mix(keys.astype(np.uint64))[doc] + (np.arange(len(starts)) - of_text[doc]).astype(np.uint64) * np.uint64(_MARK)
    begin = letters[first[:-1]] + np.arange(len(example))
    live, at, start = np.arange(len(starts)), (letters[first[1:]] + np.arange(len(example)))[which], begin[which]
    drawn, count = [], np.zeros(len(starts), np.int64)
    while len(live):
        draw = ((tb.mix(base[live] ^ (count[live].astype(np.uint64) << np.uint64(40))) >> np.uint64(40)) / 2.0**24).astype(np.float32)
        shorter = np.count_nonzero(lattice.chance[at] <= draw[:, None], axis=1)
        token = lattice.piece[at, shorter]
        at = at - (vocabulary.longest - shorter)
        drawn.append((live, np.where(token == len(vocabulary.weight), -1 - lattice.points[at].astype(np.int64), token)))
        count[live] += 1
        more = at > start
        live, at, start = live[more], at[more], start[more]
    after = np.cumsum(count)
    tokens = np.empty(after[-1] if len(after) else 0, np.int64)
    for step, (words, token) in enumerate(drawn):
        tokens[after[words] - 1 - step] = token
    tokens, width = _spell_out(tokens, vocabulary)
    return tokens, np.r_[0, np.cumsum(width)][np.r_[0, after][of_text]]


def decode(tokens: np.ndarray, first: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and their offsets, from ids as ``encode`` returns them."""
    size = np.diff(vocabulary.spelled_at)[tokens]
    ends = np.r_[0, np.cumsum(size)]
    flat = vocabulary.spelled[np.repeat(vocabulary.spelled_at[tokens] - ends[:-1], size) + np.arange(ends[-1])]
    offsets = ends[first]
    filled = offsets[:-1] < offsets[1:]
    keep = np.ones(len(flat), bool)
    keep[offsets[:-1][filled]] = False  # the space before each text
    return flat[keep], offsets - np.r_[0, np.cumsum(filled)]


def _vocabulary(spark: SparkSession, path: str | None):
    return spark.sparkContext.broadcast(Vocabulary.load(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))


def encode_documents(docs: DataFrame, model_file: str | None = None, seed: int = 0) -> DataFrame:
    """``doc_id, pieces, n_pieces, lossless`` of every document.

    The segmentation is a sample that depends on ``seed``, ``doc_id`` and the text
    alone. ``lossless`` tells that decoding the pieces gave back the very text.
    Null and empty texts have no pieces. ``model_file`` defaults to the BPE model
    in the folder that TOKENIZER_DIR names.
    """
    vocabulary = _vocabulary(docs.sparkSession, model_file)

    def run(batches):
        for block in tb.blocks(batches):
            keys = pc.fill_null(block.column("doc_id"), -1).to_numpy() + (seed << 32)
            tokens, first = encode(block.column("text"), keys, vocabulary.value)
            data, offsets = tb.text_bytes(block.column("text"))
            again, again_at = decode(tokens, first, vocabulary.value)
            same = np.diff(offsets) == np.diff(again_at)
            if not same.all() or not np.array_equal(data, again):
                same = np.array([a == b for a, b in zip(_slices(data, offsets), _slices(again, again_at))], bool)
            pieces = pa.ListArray.from_arrays(first.astype(np.int32), tokens.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pieces, pa.array(np.diff(first)), pa.array(same)],
                ["doc_id", "pieces", "n_pieces", "lossless"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, pieces array<int>, n_pieces bigint, lossless boolean")


def _slices(data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [data[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]


def decode_documents(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, text`` from ``doc_id, pieces``; null pieces give an empty text."""
    vocabulary = _vocabulary(encoded.sparkSession, model_file)

    def run(batches):
        for batch in batches:
            lists = pc.if_else(pc.is_valid(batch.column("pieces")), batch.column("pieces"),
                               pa.scalar([], batch.column("pieces").type))
            first = np.r_[0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))].astype(np.int64)
            data, offsets = decode(lists.flatten().to_numpy(), first, vocabulary.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x.decode() for x in _slices(data, offsets)], pa.string())],
                ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id bigint, text string")


def run_document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled pieces of every document of the ``documents`` table."""
    return encode_documents(load_table(spark, tables_dir, "documents"))
