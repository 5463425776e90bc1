"""Language identification by the nearest centroid.

A text becomes a vector of hashed letter groups (two and three bytes of the
lower-cased text, with everything but letters as a space), weighted by TF-IDF
and normalised. Each language has several centroids, found by clustering its
training texts, since one language can hold quite different kinds of text. The
centroid with the highest cosine names the language. A text far from all
centroids is rejected: its language is none of those learned.

Short texts are less like any centroid than long ones, so what is far is learned
for each length, from the training texts and pieces of them.

The model is fitted on at most about ``per_language`` labelled texts of each
language, chosen by a hash of their id. The tasks count, cluster and compare;
Spark's driver gets a few centroids of each language, about 130 kilobytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.llm import buffers, tables
from labtrail.sources import stage

SIZE = 1 << 13
PER_LANGUAGE, CLUSTERS, ROUNDS = 800, 4, 8
# A text is rejected below this part of the similarity that all but one in a
# thousand training texts of its length reach.
REJECT, RARE = 0.6, 0.001
# Lengths of the pieces that short texts are judged by, in letters.
PIECES = tuple(2**k for k in range(2, 10))
UNKNOWN = "und"
# Holds the answer for a text until it is taken apart.
FOUND = "_nearest_language"

# Lower-case letters as they are, upper-case ones lowered, and bytes of letters
# beyond ASCII kept; all others are a space.
LETTERS = np.full(256, 32, np.uint32)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


class Model(NamedTuple):
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    reject_below: np.ndarray  # by length class


def letter_groups(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Counts of hashed letter groups, one line per text."""
    x = LETTERS[data]
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.int64), np.diff(bounds)) * SIZE
    total = np.zeros((len(bounds) - 1) * SIZE, np.float32)
    group = x
    for n in (1, 2):
        if len(x) <= n:
            break
        group = group[:-1] * np.uint32(257) + x[n:]
        inside = (owner[n:] == owner[:-n]) & (x[n:] + x[:-n] > 64)
        cells = ((group * np.uint32(2654435761)) >> np.uint32(19)).astype(np.int64) + owner[:len(group)]
        total += np.bincount(cells[inside], minlength=len(total)).astype(np.float32)
    return total.reshape(-1, SIZE)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def length_class(counts: np.ndarray) -> np.ndarray:
    """Texts with about the same number of letter groups have the same class.
    From 2,000 on more of them make no difference."""
    return np.minimum(np.log2(counts.sum(1) + 1), 11).astype(np.int64)


def with_pieces(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Letter group counts of the texts, and then of pieces from their middles."""
    yield letter_groups(data, bounds)
    for size in PIECES:
        middles = [data[(a + b - size) // 2:(a + b + size) // 2] for a, b in zip(bounds[:-1], bounds[1:], strict=True) if b - a > size]
        if middles:
            yield letter_groups(np.concatenate(middles), np.arange(len(middles) + 1) * size)


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE, clusters: int = CLUSTERS) -> Model:
    """Learn the languages of ``labelled`` (``doc_id, text, lang``). Rows with a
    NULL language or text are left out."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = known.groupBy("lang").agg((F.lit(per_language) / F.count(F.lit(1))).alias("_share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    stage.ensure_checkpoint_dir(labelled.sparkSession)
    # One row for each language is small enough to broadcast.
    chosen = known.join(F.broadcast(share), "lang").where(draw < F.col("_share")).select("lang", "text").checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, total = 0, np.zeros(SIZE, np.int64)
        for batch in batches:
            for first, last, data, bounds in buffers.slices(batch.column("text")):
                total += (letter_groups(data, bounds) > 0).sum(0)
                texts += last - first
        yield pa.RecordBatch.from_pydict({"cell": np.arange(-1, SIZE), "n": np.append(texts, total)})

    totals = dict(map(tuple, chosen.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()))
    found = np.array([totals.get(cell, 0) for cell in range(SIZE)])
    idf = np.log((1 + totals.get(-1, 0)) / (1 + found)).astype(np.float32) + 1

    def centres(texts: pa.Table) -> pa.Table:
        column = texts.sort_by("text")["text"].combine_chunks()
        points = np.concatenate([vectors(letter_groups(data, bounds), idf) for _, _, data, bounds in buffers.slices(column)])
        centroids = cluster(points, clusters)
        return pa.table({"lang": [texts["lang"][0].as_py()] * len(centroids), "at": np.arange(len(centroids)),
                         "centroid": pa.array([c.astype(np.float32).tobytes() for c in centroids], pa.binary())})

    rows = sorted(map(tuple, chosen.groupBy("lang").applyInArrow(centres, "lang string, at long, centroid binary").collect()))
    whole = np.frombuffer(b"".join(c for *_, c in rows), np.float32).reshape(-1, SIZE)
    shared = labelled.sparkSession.sparkContext.broadcast(whole)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in buffers.slices(batch.column("text")):
                for counts in with_pieces(data, bounds):
                    near = (vectors(counts, idf) @ shared.value.T).max(1)
                    yield pa.RecordBatch.from_pydict({"length": length_class(counts), "near": near.astype(np.float64)})

    limits = dict(map(tuple, chosen.mapInArrow(compare, "length long, near double").where("length > 0").groupBy("length").agg(
        F.percentile_approx("near", RARE, 10_000)).collect())) if rows else {0: 1.0}
    lengths = sorted(limits)
    by_length = np.interp(np.arange(12), lengths, [REJECT * limits[n] for n in lengths])
    return Model([lang for lang, *_ in rows], whole, idf, by_length)


def cluster(points: np.ndarray, clusters: int) -> np.ndarray:
    """Centroids of normalised points by cosine, starting far from each other."""
    centroids = points.mean(0, keepdims=True)
    while len(centroids) < min(clusters, len(points)):
        centroids = np.vstack([centroids, points[(points @ centroids.T).max(1).argmin()]])
    for _ in range(ROUNDS):
        own = (points @ centroids.T).argmax(1)
        centroids = np.vstack([points[own == c].mean(0) for c in np.unique(own)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids


def nearest_language(docs: DataFrame, model: Model) -> Column:
    """``lang, score, rejected`` of the column ``text``, as a struct."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang:string,score:double,rejected:boolean>")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        languages, centroids, idf, reject_below = shared.value
        out = pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "rejected": True})
        if languages:
            best, cosines, least = np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts))
            for first, last, data, bounds in buffers.slices(pa.array(texts, pa.large_string(), from_pandas=True)):
                counts = letter_groups(data, bounds)
                near = vectors(counts, idf) @ centroids.T
                best[first:last], cosines[first:last] = near.argmax(1), near.max(1)
                least[first:last] = reject_below[length_class(counts)]
            out["lang"], out["score"] = np.array(languages, dtype=object)[best], np.clip(cosines, 0, 1)
            out["rejected"] = cosines < least
        return out

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    return F.when(F.regexp_like("text", F.lit(r"\p{L}")), nearest("text")).otherwise(nothing)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine to the nearest centroid, 0
    to 1) and ``rejected``, which replace columns of these names.

    A text that is NULL or has no letter is ``und`` with a score of 0, and
    rejected. A tie goes to the language that comes first by name. Without any
    learned language every text is rejected.
    """
    found = docs.withColumn(FOUND, nearest_language(docs, model))
    return found.withColumns({"lang_pred": F.col(FOUND)["lang"], "score": F.col(FOUND)["score"],
                              "rejected": F.col(FOUND)["rejected"]}).drop(FOUND)


def held_out(remainder: int, of: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == remainder, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; one in five ids is kept from training."""
    docs = tables.read(spark, tables_dir, "documents").withColumn("held_out", held_out(0, 5))
    model = fit(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")


def keep_known(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows in none of the languages that its own labels
    (``lang``) teach, and without NULL texts and those without a letter. All
    columns stay as they are, and so do repeated rows."""
    return docs.withColumn(FOUND, nearest_language(docs, fit(docs))).where(~F.col(FOUND)["rejected"]).drop(FOUND)
