"""Packing of tokenised documents into training sequences of equal cost.

Attention makes the cost of a document grow with the square of its length, so
two full sequences can differ widely in cost. Documents are therefore assigned
in descending length, each to the sequence with the lowest cost so far among
those that have room for it. Where none has, the document is cut to fill the
emptiest sequence.

Documents are dealt to groups by a hash, and each group is packed by itself.
The sequences of a group are laid out first, so that they hold its tokens
exactly: as many full ones as fit, and for the rest one sequence for each power
of two in it, which needs no padding.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.llm import buffers, tables, words

SEQUENCE, END_OF_TEXT = 4096, 2
# Text in a group, in bytes; a document counts for a few more than it has.
GROUP_BYTES, DOCUMENT_BYTES = 8 << 20, 8
# A token costs this much beside attention, counted in pairs of tokens: about
# six times the width of the model that is trained.
TOKEN_COST = 6 * 2048
# Words that a Python process remembers the tokens of, in about 100 MB.
KNOWN_WORDS = 2_000_000


class Encoder:
    """Token ids of whole batches of texts.

    Tokenizers that drop white space treat each word alone. For them each
    distinct word is encoded once, which is many times faster.
    """

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.by_word = self.encode(["a b\n a"])[0] == sum(self.encode(["a", "b", "a"]), [])
        self.forget()

    def forget(self) -> None:
        # Hashes of known words in order, and where the tokens of each are.
        self.hashes, self.starts, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.tokens = np.empty(0, np.uint32)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, hashes: np.ndarray, spelled: list[str]) -> None:
        """Remember the tokens of new words."""
        ids = self.encode(spelled)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        starts = len(self.tokens) + np.cumsum(sizes) - sizes
        self.tokens = np.concatenate([self.tokens, np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))])
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes, self.starts, self.sizes = (
            np.insert(old, at, new[order]) for old, new in
            ((self.hashes, hashes), (self.starts, starts), (self.sizes, sizes)))

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each word among the known ones, and whether it is there."""
        at = np.searchsorted(self.hashes, hashes)
        return at, np.append(self.hashes, np.uint64(0))[at] == hashes

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts ``data[bounds[i]:bounds[i + 1]]``, one after another,
        and the bounds of each text in them."""
        raw = data.tobytes()
        if not self.by_word:
            ids = self.encode([raw[a:b].decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
            return np.array(sum(ids, []), np.uint32), np.cumsum([0, *map(len, ids)])
        found = words.split(data, bounds)
        which, distinct = pd.factorize(found.hash)
        new = np.flatnonzero(~self.places(distinct)[1])
        if len(new):
            if len(self.hashes) + len(new) > KNOWN_WORDS:
                self.forget()
                new = np.arange(len(distinct))
            first = np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1))[new]
            self.learn(distinct[new], [raw[a:b].decode() for a, b in zip(
                found.start[first].tolist(), found.end[first].tolist(), strict=True)])
        at = self.places(distinct)[0][which]
        counts = self.sizes[at]
        after = np.cumsum(counts)
        ids = self.tokens[np.repeat(self.starts[at] - after + counts, counts) + np.arange(counts.sum())]
        return ids, np.concatenate([[0], after])[np.searchsorted(found.text, np.arange(len(bounds)))]


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """One for each Python process, so that later tasks know the words of earlier ones."""
    return Encoder(vocabulary)


def pieces(docs: DataFrame, vocabulary: str, size: int, end: int) -> DataFrame:
    """Tokens of each document, in pieces of at most ``size``. The bytes of the
    ids are sorted by their place, as the high ones are nearly all zero."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        for batch in batches:
            for first, last, data, bounds in buffers.slices(batch.column("text")):
                rows, start, tokens, planes = [], [], [], []
                every, ends = encode(data, bounds)
                for row in range(first, last):
                    ids = np.append(every[ends[row - first]:ends[row - first + 1]], np.uint32(end))
                    for at in range(0, len(ids), size):
                        rows.append(row)
                        start.append(at)
                        tokens.append(len(ids))
                        planes.append(ids[at:at + size].astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(pa.array(rows)), "start": pa.array(start, pa.int64()),
                    "doc_tokens": pa.array(tokens, pa.int64()), "planes": pa.array(planes, pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        work, f"doc_id {kind}, start long, doc_tokens long, planes binary")


def place(lengths: list[int], size: int) -> tuple[list[tuple[int, int, int, int, int]], list[int]]:
    """Where pieces of these lengths go, as ``piece, first token of it, tokens,
    sequence, offset``, and the number of tokens in each sequence."""
    full, rest = divmod(sum(lengths), size)
    sizes = [size] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    room, cost = np.array(sizes), np.zeros(len(sizes))
    left = [(-n, piece, 0) for piece, n in enumerate(lengths)]
    heapq.heapify(left)
    placed = []
    while left:
        n, piece, start = heapq.heappop(left)
        n = -n
        fits = room >= n
        to = int(np.where(fits, cost, np.inf).argmin())
        if not fits[to]:
            to = int(room.argmax())
            heapq.heappush(left, (int(room[to]) - n, piece, start + int(room[to])))
            n = int(room[to])
        placed.append((piece, start, n, to, sizes[to] - int(room[to])))
        room[to] -= n
        cost[to] += n * (n + TOKEN_COST)
    return placed, sizes


def pack(docs: DataFrame, vocabulary: str, size: int = SEQUENCE, end: int = END_OF_TEXT) -> DataFrame:
    """All tokens of ``docs`` (``doc_id, text``), packed into sequences.

    ``vocabulary`` is the content of a tokenizer file. A document's tokens are
    those of its text and ``end``; a NULL or empty text has ``end`` alone. One
    row for each piece of a document: ``doc_id``, ``start`` (its first token in
    the document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, ``sequence_tokens`` and ``ids`` (little-endian, 32 bits each).
    Sequences have ``size`` tokens, or fewer if that is a power of two. Repeated
    rows and rows with a NULL id are documents of their own.
    """
    weight = F.coalesce(F.octet_length("text"), F.lit(0)) + DOCUMENT_BYTES
    groups = -(-(docs.agg(F.sum(weight.cast("long"))).first()[0] or 1) // GROUP_BYTES)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def fill(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        # In an order of their own, so that a repeated task packs them alike.
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("planes", "ascending")])
        planes = group["planes"].to_pylist()
        placed, sizes = place([len(p) // 4 for p in planes], size)
        piece, first, length, sequence, offset = np.array(placed, np.int64).reshape(-1, 5).T
        ids = [np.frombuffer(planes[p], np.uint8).reshape(4, -1)[:, a:a + n].T.tobytes()
               for p, a, n in zip(piece.tolist(), first.tolist(), length.tolist(), strict=True)]
        took = group.take(pa.array(piece))
        return pa.table({
            "doc_id": took["doc_id"], "start": took["start"].to_numpy() + first, "length": length,
            "doc_tokens": took["doc_tokens"], "sequence_id": (key[0].as_py() << 32) + sequence, "offset": offset,
            "sequence_tokens": np.array(sizes, np.int64)[sequence], "ids": pa.array(ids, pa.binary())})

    return (pieces(docs, vocabulary, size, end)
            .groupBy(F.pmod(F.xxhash64("doc_id", "start", "planes"), F.lit(groups)).alias("group"))
            .applyInArrow(fill, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, "
                                "offset long, sequence_tokens long, ids binary"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place and checksum of every piece of every document in the packed
    sequences. ``tokenizer`` is a tokenizer file, by default the BPE vocabulary
    with word ends in the folder that ``TOKENIZER_DIR`` names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        packed = pack(tables.read(spark, tables_dir, "documents"), file.read())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
