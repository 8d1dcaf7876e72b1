"""Alignment of two tokenizers' tokens on the same texts, and how often their tokens meet.

A task encodes its documents with both tokenizers and works on Arrow tables of all
their tokens. Tokens are joined on the document and the byte at which they end: where
both end, the text is cut into groups, and between two ends of any kind lies one pair
of overlapping tokens. Each block of documents counts its pairs, Spark adds up the
counts of all blocks, and every block gets back those of its own pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm import textblocks as tb
from tripscope.session import run_folder
from tripscope.sources.sinks import write_parquet
from tripscope.sources.tables import load_table

_BLOCK_BYTES = 1 << 19
_DOC = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
_BLOCK = f"block bigint, {_DOC}, links array<int>, pairs array<struct<a: int, b: int, docs: bigint>>"
_RESULT = _DOC.replace("groups_sha256", "n_best bigint, count_sum bigint, groups_sha256")
# How byte-level BPEs split a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MARKS = [",", "|", ";", ""]  # within a group, after its first tokenizer's tokens, after the group, at the end


class ByteTokens:
    """A byte-level BPE from a file of the ``tokenizers`` library, and the bytes of its tokens.

    Such vocabularies number their tokens in the order of merging, which is all that
    the faster ``tiktoken`` needs to give the same tokens. Special tokens are plain text.
    """

    def __init__(self, file: bytes):
        # Printable bytes are written as themselves and the others as the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        described = json.loads(file)
        special = {token["id"] for token in described["added_tokens"] if token["special"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in described["model"]["vocab"].items() if i not in special}
        self._model = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = pa.array([b"", *ranks], pa.binary()).take(pa.array(
            np.bincount(list(ranks.values()), np.arange(1, len(ranks) + 1)).astype(np.int64)))

    def encode(self, texts: list[str]) -> pa.ListArray:
        return _lists([self._model.encode_ordinary(" " + text) for text in texts])


class PieceTokens:
    """A SentencePiece BPE model, which puts a space before the text, and the bytes of its pieces.

    If no piece holds a space after another character, as usual, no merge crosses from one
    word to the next, and each distinct word is encoded once.
    """

    def __init__(self, file: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=file)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self._by_word = not any(re.search("[^▁]▁", piece) for piece in pieces)
        self._space = [self._model.piece_to_id("▁")]
        self.token_bytes = pa.array([bytes([int(piece[3:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
                                     for i, piece in enumerate(pieces)], pa.binary())

    def encode(self, texts: list[str]) -> pa.ListArray:
        if not self._by_word:
            return _lists(self._model.encode(texts, num_threads=1))
        words = [re.findall(" +[^ ]*", " " + text) for text in texts]
        ends = np.cumsum([0, *map(len, words)])
        coded = pa.array(chain.from_iterable(words), pa.string(), size=int(ends[-1])).dictionary_encode()
        # The model puts back the space that each word loses here; a lone space would be nothing to it.
        found = self._model.encode([word[1:] for word in coded.dictionary.to_pylist()], num_threads=1)
        tokens = _lists([ids or self._space for ids in found]).take(coded.indices)
        return pa.ListArray.from_arrays(pa.array(tokens.offsets.to_numpy()[ends], pa.int32()), tokens.values)


def _lists(encoded: list[list[int]]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, encoded)])
    flat = np.fromiter(chain.from_iterable(encoded), np.int32, ends[-1])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _joined(tokens: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """The bytes of each text's tokens, one after the other."""
    return pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, token_bytes.take(tokens.values)), b"")


def _ends(tokens: pa.ListArray, token_bytes: pa.Array, name: str) -> pa.Table:
    """Every token with its end: the number of its document, and in the lower 40 bits the byte of the text."""
    doc = pc.list_parent_indices(tokens).to_numpy()
    end = np.cumsum(pc.binary_length(token_bytes).to_numpy()[tokens.values.to_numpy()], dtype=np.int64)
    before = np.r_[0, end][tokens.offsets.to_numpy()[:-1]]
    return pa.table({"end": end - before[doc] + (doc.astype(np.int64) << 40), name: tokens.values})


def _written_groups(ends: pa.Table, doc: np.ndarray, group: np.ndarray, texts: int, marks: pa.Array) -> list[str]:
    """Digest of each document's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    sides = []
    for side, name in enumerate("ab"):
        there = ends.column(name).is_valid().to_numpy()
        sides.append((group[there] * 2 + side, ends.column(name).drop_null().to_numpy().astype(np.int64), doc[there]))
    place, token, doc = (np.concatenate(x) for x in zip(*sides))
    order = np.argsort(place, kind="stable")
    place, token, doc = place[order], token[order], doc[order]
    mark = np.where(np.diff(place, append=-1) != 0, place % 2 + 1, 0)
    mark[np.diff(doc, append=-1) != 0] = 3
    starts = pa.array(np.searchsorted(doc, np.arange(texts + 1)), pa.int32())
    written = pc.binary_join(pa.ListArray.from_arrays(starts, marks.take(pa.array(token * len(_MARKS) + mark))), "")
    return [hashlib.sha256(text.as_buffer()).hexdigest() if text.as_py() else "" for text in written]


def _align(block: pa.RecordBatch, first, second, marks: pa.Array, number: int) -> Iterator[pa.RecordBatch]:
    """A row for each document, whose links are places in the block's list of pairs; and a row with that list."""
    texts = pc.fill_null(block.column("text"), "").to_pylist()
    tokens = [tokenizer.encode(texts) for tokenizer in (first, second)]
    spaced = pa.array([b" " + text.encode() for text in texts], pa.binary())
    usable = pc.not_equal(pc.binary_length(spaced), 1)
    for found, tokenizer in zip(tokens, (first, second)):
        usable = pc.and_(usable, pc.equal(_joined(found, tokenizer.token_bytes), spaced))
    nothing = pa.scalar([], pa.list_(pa.int32()))
    a, b = (pc.if_else(usable, found, nothing) for found in tokens)

    ends = _ends(a, first.token_bytes, "a").join(_ends(b, second.token_bytes, "b"), "end", join_type="full outer",
                                                 use_threads=False).sort_by("end")
    cut = pc.and_(ends.column("a").is_valid(), ends.column("b").is_valid()).to_numpy().astype(np.int64)
    doc = ends.column("end").to_numpy() >> 40
    digests = _written_groups(ends, doc, np.cumsum(cut) - cut, len(texts), marks)
    # Up to the next end, the tokens that overlap are those that end next.
    links = pa.table({"doc": doc, "pair": pc.add(pc.shift_left(pc.fill_null_backward(ends.column("a")).cast("int64"), 32),
                                                 pc.fill_null_backward(ends.column("b")).cast("int64"))})
    held = links.group_by(["doc", "pair"], use_threads=False).aggregate([]).group_by("pair", use_threads=False).aggregate([("pair", "count")])
    pair = held.column("pair").combine_chunks()
    places = pc.index_in(links.column("pair").combine_chunks(), value_set=pair)
    n_links = np.bincount(doc, minlength=len(texts))
    pairs = pa.StructArray.from_arrays(
        [pc.shift_right(pair, 32).cast("int32"), pc.bit_wise_and(pair, 2**32 - 1).cast("int32"), held.column("pair_count").combine_chunks()],
        ["a", "b", "docs"])
    schema = pa.schema([(name, pa.string() if name == "groups_sha256" else pa.int64()) for name in ("block", *_names(_DOC))]
                       + [("links", pa.list_(pa.int32())), ("pairs", pa.list_(pairs.type))])
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(texts), number)), block.column("doc_id"), *(pc.list_value_length(x).cast("int64") for x in (a, b)),
         pa.array(np.bincount(doc, cut, len(texts)).astype(np.int64)), pa.array(n_links), pa.array(digests, pa.string()),
         pa.ListArray.from_arrays(pa.array(np.cumsum(np.r_[0, n_links]), pa.int32()), places), pa.nulls(len(texts), schema.field("pairs").type)],
        schema=schema)
    yield pa.RecordBatch.from_arrays(
        [pa.array([number]), *(pa.nulls(1, field.type) for field in list(schema)[1:-1]), pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), pairs)],
        schema=schema)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _sum_up(block: pa.Table, counts: pa.Table) -> pa.Table:
    """Look up the corpus-wide counts of a block's links and add them up for each document."""
    links = pc.list_flatten(block.column("links")).to_numpy()
    place = counts.column("place").to_numpy()
    known, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    known[place], best[place] = counts.column("known").to_numpy(), counts.column("best").to_numpy()
    ends = np.cumsum(np.r_[0, block.column("n_links").to_numpy()])
    for name, values in (("n_best", best), ("count_sum", known)):
        block = block.append_column(name, pa.array(np.diff(np.r_[0, np.cumsum(values[links])][ends])))
    return block.select(_names(_RESULT))


def align_tokens(docs: DataFrame, first_path: str | None = None, second_path: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE (A) and a SentencePiece model (B) lie on each text.

    Returns for each row of ``doc_id, text``: its tokens ``n_a`` and ``n_b``; ``n_groups``,
    the parts between bytes at which tokens of both end; ``n_links``, the pairs of
    tokens that overlap; ``n_best``, the links to a partner that A's token meets in more
    documents than any other; ``count_sum``, the number of documents that hold each link's
    pair of tokens, added up; and ``groups_sha256``, the digest of the groups' token ids.
    Null and empty texts, and those that either tokenizer does not give back byte by byte,
    have no tokens. A text is encoded whole by one task, however long it is. Repeated rows
    count as documents of their own; other columns are ignored. The paths default to files
    of the folder that ``TOKENIZER_DIR`` names.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "alignment")
    files = spark.sparkContext.broadcast([
        Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_bytes()
        for path, name in ((first_path, "byte_bpe_50k.json"), (second_path, "piece_bpe_32k.model"))])

    def align(batches):
        first, second = ByteTokens(files.value[0]), PieceTokens(files.value[1])
        marks = pa.array([f"{i}{mark}" for i in range(max(len(first.token_bytes), len(second.token_bytes))) for mark in _MARKS])
        task = TaskContext.get().partitionId() << 32
        for number, block in enumerate(tb.blocks(batches, target=_BLOCK_BYTES)):
            yield from _align(block, first, second, marks, task + number)
            pa.default_memory_pool().release_unused()

    blocks = write_parquet(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _BLOCK), f"{folder}/blocks")
    met = blocks.where("pairs IS NOT NULL").select("block", F.posexplode("pairs").alias("place", "pair")).select(F.col("block").alias("owner"), "place", "pair.*")
    pairs = met.groupBy("a", "b").agg(F.sum("docs").alias("known"))
    # A token meets at most as many others as the second vocabulary has.
    most = F.max("known").over(Window.partitionBy("a"))
    pairs = write_parquet(pairs.withColumn("best", (F.col("known") == most).cast("int")), f"{folder}/pairs")
    counts = met.join(pairs, ["a", "b"]).select("owner", "place", "known", "best")
    return (blocks.where("pairs IS NULL").drop("pairs").groupBy("block").cogroup(counts.groupBy("owner"))
            .applyInArrow(_sum_up, _RESULT))


def run_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of two tokenizers on every text of the ``documents`` table."""
    return align_tokens(load_table(spark, tables_dir, "documents"))
