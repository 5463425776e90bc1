"""Removal of passages that documents with a smaller id already have.

A window is 13 consecutive words. A word goes if a window that covers it also
starts in a document with a smaller id. Windows are looked up in FM-indexes,
one per shard, by backward search over a wavelet matrix.

Every shard would have to see every document if shards were made of documents.
Here they are made of passages instead. Of the runs of four words in a window,
the one with the least hash is its anchor, so equal windows have equal anchors
wherever they stand. Neighbouring windows with one anchor form a passage:

1. Anchors that occur in one document only are dropped; their windows cannot
   repeat.
2. The other passages are cut from the texts. A task keeps the words of equal
   passages once, with the least document id, so a passage that a third of all
   documents share is one such row for each map task, not one for each document.
3. Passages are dealt to shards by anchor. A shard indexes them and finds the
   least document id of each window. Passages of an anchor that stands in very
   many places are cut into single windows and dealt by these, so that a common
   phrase is no single shard.
4. The answers go back to the documents, which drop the covered words.

Each step is written before the next one begins, and its shuffle files go.

Words are compared by all 64 bits of their hash. Half of them would not do: a
passage that many documents share but for one word of their own has as many
pairs of windows as the square of their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.llm import buffers, tables, words
from labtrail.llm.fm_index import FMIndex
from labtrail.sources import stage

WINDOW, ANCHOR = 13, 4
# Passages in a shard, about 20 words each.
SHARD_PASSAGES = 30_000
# Places of an anchor from which on its passages are dealt by their windows.
COMMON = 20_000
# Different passages that a task keeps before it passes them on.
KEPT_PASSAGES = 50_000


def anchors(found: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of each passage; windows are
    numbered by their first word."""
    n = len(found.hash) - WINDOW + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    runs = np.zeros(len(found.hash) - ANCHOR + 1, np.uint64)
    for k in range(ANCHOR):
        runs = runs * np.uint64(words.BASE) + found.hash[k:k + len(runs)]
    runs = words.mixed(runs)
    least = runs[:n].copy()
    for k in range(1, WINDOW - ANCHOR + 1):
        np.minimum(least, runs[k:k + n], out=least)
    whole = found.text[:n] == found.text[WINDOW - 1:]
    same = np.concatenate([[False], (least[1:] == least[:-1]) & whole[:-1] & (found.text[1:n] == found.text[:n - 1])])
    first = np.flatnonzero(whole & ~same)
    ends = np.flatnonzero(np.concatenate([~(same[1:] & whole[1:]), [True]]) & whole)
    return least[first].view(np.int64), first, ends - first + 1


def passages(docs: DataFrame) -> DataFrame:
    """``anchor, doc_id, at, n`` of every passage."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, last, data, bounds in buffers.slices(batch.column("text")):
                found = words.split(data, bounds)
                anchor, at, n = anchors(found)
                starts = np.searchsorted(found.text, np.arange(last - first))
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchor, "doc_id": ids[first:last][found.text[at]].astype(np.int64),
                    "at": (at - starts[found.text[at]]).astype(np.int32), "n": n.astype(np.int32)})

    return docs.mapInArrow(work, "anchor long, doc_id long, at int, n int")


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[bytes, int, int, int, bytes]]]:
    """Name, document, first word, shard key and words of the passages that are
    listed in ``places``, for some texts at a time."""
    for batch in batches:
        ids, places = batch.column("doc_id").to_pylist(), batch.column("places")
        for first, last, data, bounds in buffers.slices(batch.column("text")):
            found = words.split(data, bounds)
            raw = found.hash.tobytes()
            starts = np.searchsorted(found.text, np.arange(last - first)).tolist()
            out = []
            for i in range(first, last):
                for p in places[i].as_py():
                    parts = [(p["at"], p["n"] + WINDOW - 1)]
                    if p["common"]:
                        parts = [(p["at"] + k, WINDOW) for k in range(p["n"])]
                    for begin, n in parts:
                        at = 8 * (starts[i - first] + begin)
                        name = xxhash.xxh3_128_digest(raw[at:at + 8 * n])
                        key = int.from_bytes(name[:8], "big", signed=True) if p["common"] else p["anchor"]
                        out.append((name, ids[i], begin, key, raw[at:at + 8 * n]))
            yield out


def passage_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each passage, once for many texts, with the least document
    that has it among these."""
    seen: dict[bytes, tuple[int, int, bytes]] = {}

    def rows() -> pa.RecordBatch:
        doc_id, key, spelled = zip(*seen.values(), strict=True) if seen else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(seen, pa.binary()), pa.array(doc_id, pa.int64()), pa.array(key, pa.int64()),
                                           pa.array(spelled, pa.binary())], ["passage", "doc_id", "shard_key", "words"])

    for found in cut(batches):
        for name, doc_id, _, key, spelled in found:
            if name not in seen or doc_id < seen[name][0]:
                seen[name] = doc_id, key, spelled
        if len(seen) > KEPT_PASSAGES:
            yield rows()
            seen.clear()
    yield rows()


def passage_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each passage stands."""
    for found in cut(batches):
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.int64()),
             pa.array([f[2] for f in found], pa.int32())], ["passage", "doc_id", "at"])


def first_holders(shard: pa.Table) -> pa.Table:
    """For each passage of a shard, the least document id of each of its windows."""
    shard = shard.sort_by([("passage", "ascending"), ("doc_id", "ascending")])
    names = shard["passage"].to_pylist()
    shard = shard.take(pa.array([i for i, name in enumerate(names) if not i or name != names[i - 1]]))
    parts = [np.frombuffer(w, np.uint64) for w in shard["words"].to_pylist()]
    sizes = np.array([len(p) for p in parts])
    numbers = np.unique(np.concatenate(parts), return_inverse=True)[1] + 1
    ends = np.cumsum(sizes + 1) - 1
    text = np.zeros(ends[-1] + 1, np.int64)
    inside = np.ones(len(text), bool)
    inside[ends] = False
    text[inside] = numbers
    index = FMIndex(text)
    counts = sizes - WINDOW + 1
    owner = np.repeat(np.arange(len(parts)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    last = (ends - sizes)[owner] + offset + WINDOW - 1
    low, high = index.windows(text, last, WINDOW)
    holder = shard["doc_id"].to_numpy()
    least = holder[owner]
    several = np.flatnonzero(high - low > 1)
    if len(several):
        spans, which = np.unique(np.stack([low[several], high[several]], 1), axis=0, return_inverse=True)
        at_suffix = np.append(holder[np.searchsorted(ends, index.suffixes)], np.iinfo(np.int64).max)
        least[several] = np.minimum.reduceat(at_suffix, spans.ravel())[::2][which.ravel()]
    bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.table({"passage": shard["passage"], "holders": pa.ListArray.from_arrays(bounds, pa.array(least))})


def remove_repeats(docs: DataFrame, work_dir: str) -> DataFrame:
    """``doc_id, text`` with the words that are left, joined by one space, and
    ``n_words`` and ``n_removed``, for each row of ``docs`` (``doc_id, text``).

    NULL and empty texts have no words. Texts of fewer than 13 words lose none.
    Rows that repeat an id are judged against smaller ids only, so equal rows
    keep the same words. Rows with a NULL id lose nothing and take nothing away.
    """
    docs = docs.select("doc_id", "text")
    every = passages(docs.where(F.col("doc_id").isNotNull()))
    shared = (every.groupBy("anchor").agg(F.min("doc_id").alias("_a"), F.max("doc_id").alias("_b"), F.count("at").alias("_n"))
              .where("_a < _b").select("anchor", (F.col("_n") > COMMON).alias("common")))
    places = stage.stage_and_reload(every.join(shared, "anchor").groupBy("doc_id").agg(
        F.collect_set(F.struct("anchor", "at", "n", "common")).alias("places")), f"{work_dir}/places", free_shuffles=True)
    # The texts are read again for the places of passages, as that takes less disk
    # than to store all words of passages beside the shuffle to their shards.
    cuttable = docs.join(places, "doc_id").select("doc_id", "text", "places")
    shards = -(-(places.agg(F.sum(F.size("places"))).first()[0] or 1) // SHARD_PASSAGES)
    holders = stage.stage_and_reload(
        cuttable.mapInArrow(passage_words, "passage binary, doc_id long, shard_key long, words binary")
        .groupBy(F.pmod(F.xxhash64("shard_key"), F.lit(shards)).alias("shard"))
        .applyInArrow(first_holders, "passage binary, holders array<long>"), f"{work_dir}/holders", free_shuffles=True)
    removed = stage.stage_and_reload(
        cuttable.mapInArrow(passage_places, "passage binary, doc_id long, at int").join(holders, "passage")
        .withColumn("windows", F.filter(F.transform("holders", lambda h, i: F.when(
            h < F.col("doc_id"), F.col("at") + i)), lambda w: w.isNotNull()))
        .where(F.size("windows") > 0).groupBy("doc_id").agg(F.flatten(F.collect_set("windows")).alias("windows")),
        f"{work_dir}/removed", free_shuffles=True)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in buffers.slices(batch.column("text")):
                found = words.split(data, bounds)
                starts = np.searchsorted(found.text, np.arange(last - first + 1))
                covered = np.zeros(len(found.hash) + 1, np.int64)
                for i, windows in enumerate(batch.column("windows")[first:last]):
                    at = np.unique(windows.values.to_numpy()) if windows.is_valid else np.empty(0, np.int64)
                    at = at[at + WINDOW <= starts[i + 1] - starts[i]] + starts[i]
                    covered[at] += 1
                    covered[at + WINDOW] -= 1
                kept = np.cumsum(covered[:-1]) == 0
                n_words = np.diff(starts)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[first:last], "text": buffers.joined(data, found, kept, last - first),
                    "n_words": n_words, "n_removed": n_words - np.bincount(found.text[kept], minlength=last - first)})

    return docs.join(removed, "doc_id", "left").select("doc_id", "text", "windows").mapInArrow(
        drop, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document: word counts and a digest of the kept words."""
    left = remove_repeats(tables.read(spark, tables_dir, "documents"), stage.new_work_dir(spark, "repeats"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
