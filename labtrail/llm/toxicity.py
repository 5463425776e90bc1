"""Toxicity scores from boosted trees over dense features.

A lexicon of word beginnings that mark toxic texts is learned from one half of
the training rows. The other half trains gradient-boosted trees over a dozen
features of each text: how densely lexicon entries occur and how strong they
are, how often they stand near a word of address, and the rates of capitals,
punctuation and obfuscated words. An isotonic fit on rows that the trees have
not seen turns their output into a probability.

Training uses at most about ``max_rows`` labelled texts, chosen by a hash of
their id. Scores cover every text in full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.llm import buffers, tables
from labtrail.llm.language import held_out
from labtrail.sources import stage

MAX_ROWS, MAX_LEXICON = 24_000, 4_000
TREES, DEPTH = 16, 3
# Lengths of word beginnings, fewest toxic texts, and how many times likelier a
# toxic text must be to hold an entry.
STEMS, MIN_TEXTS, MIN_RATIO = (4, 5, 6, 9), 3, 6.0
NEAR = 60  # characters between an entry and a word of address

# Words that address the reader, in English, German, French and Spanish.
ADDRESS = ("you", "your", "you're", "u", "du", "dich", "dein", "ihr", "tu", "toi", "vous", "tú", "ti", "usted", "eres")


class Model(NamedTuple):
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def stems_of(text: str) -> set[str]:
    words = set(text.lower().split())
    return {w[:n] for w in words for n in STEMS if len(w) >= n}


def learn_lexicon(labelled: DataFrame, max_lexicon: int = MAX_LEXICON) -> dict[str, float]:
    """Word beginnings of ``labelled`` (``text, toxic``) and their strength, the
    logarithm of how much likelier toxic texts are to hold them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                found[toxic].update(stems_of(text or ""))
            stems = list(found[0] | found[1])
            yield pa.RecordBatch.from_pydict({"stem": pa.array(stems, pa.string()),
                                              "clean": pa.array([found[0][s] for s in stems], pa.int64()),
                                              "toxic": pa.array([found[1][s] for s in stems], pa.int64())})

    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic_rate = F.col("toxic") / (totals.get(1, 0) + 1)
    clean_rate = (F.col("clean") + 0.5) / (totals.get(0, 0) + 1)
    counted = (labelled.mapInArrow(count, "stem string, clean long, toxic long").groupBy("stem")
               .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .where((F.col("toxic") >= MIN_TEXTS) & (toxic_rate / clean_rate >= MIN_RATIO)))
    best = counted.select("stem", F.log(toxic_rate / clean_rate).alias("strength"),
                          (toxic_rate - clean_rate).alias("gain")).orderBy(F.desc("gain"), "stem").limit(max_lexicon)
    return {r["stem"]: r["strength"] for r in best.collect()}


def with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``docs`` with ``features`` of ``text``; NULL and empty texts get zeros."""
    kind = np.zeros(256, np.uint8)  # 1 letter, 2 white space, 0 other
    kind[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
    kind[[32, *range(9, 14)]] = 2

    @F.pandas_udf("array<double>")
    def features(texts):
        import pandas as pd

        search = ahocorasick.Automaton()
        for word in ADDRESS:
            search.add_word(f" {word} ", (" ", 0.0))
        for stem, strength in lexicon.items():
            search.add_word(f" {stem}", (stem, strength))
        search.make_automaton()
        shapes = np.zeros((len(texts), 5))
        for first, last, data, bounds in buffers.slices(pa.array(texts, pa.large_string(), from_pandas=True)):
            k = np.concatenate([[2], kind[data], [2]])
            starts = (k[1:-1] != 2) & (k[:-2] == 2)
            upper = (data >= 65) & (data < 91)
            odd = (k[1:-1] == 0) & (k[:-2] == 1) & (k[2:] == 1)
            marks = np.stack([starts, k[1:-1] == 1, upper, k[1:-1] == 0, odd])
            sums = np.concatenate([np.zeros((5, 1)), np.cumsum(marks, axis=1)], axis=1)
            shapes[first:last] = (sums[:, bounds[1:]] - sums[:, bounds[:-1]]).T
        out = []
        for text, (words, letters, upper, marks, odd) in zip(texts, shapes, strict=True):
            line = f" {' '.join((text or '').lower().split())} "
            hits = list(search.iter(line))
            address = np.array([at for at, (stem, _) in hits if stem == " "])
            found = [(at, stem, strength) for at, (stem, strength) in hits if stem != " "]
            strengths = np.array([s for *_, s in found])
            near = 0
            if len(address) and found:
                at = np.array([a for a, *_ in found])
                right = np.searchsorted(address, at)
                gap = np.minimum(np.abs(at - address[np.maximum(right - 1, 0)]),
                                 np.abs(address[np.minimum(right, len(address) - 1)] - at))
                near = int((gap <= NEAR).sum())
            words, letters = max(words, 1), max(letters, 1)
            out.append([len(found) / words, strengths.sum() / words, strengths.max(initial=0), float(len(found)),
                        float(len({s for _, s, _ in found})), near / words, len(address) / words,
                        upper / letters, marks / letters, odd / words, float(np.log1p(words))])
        return pd.Series(out)

    return docs.withColumn("features", array_to_vector(features("text")))


def fit(labelled: DataFrame, work_dir: str, max_rows: int = MAX_ROWS) -> Model:
    """Learn from ``labelled`` (``doc_id, text, toxic``). Rows with a NULL label
    or text are left out. If one of the labels is missing, every text later
    gets the rate of label 1."""
    known = labelled.where(F.col("toxic").isin(0, 1) & F.col("text").isNotNull())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    rows = stage.stage_and_reload(
        known.select("text", F.col("toxic").cast("int").alias("toxic"), draw.alias("_draw"),
                     F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(6)).alias("fold"))
        .where(F.col("_draw") < F.lit(max_rows) / F.greatest(F.lit(known.count()), F.lit(1))), f"{work_dir}/sample")
    rate = rows.agg(F.avg("toxic")).first()[0] or 0.0
    lexicon = learn_lexicon(rows.where("fold < 3").select("text", "toxic"))
    shaped = stage.stage_and_reload(
        with_features(rows.where("fold >= 3"), lexicon).select(
            vector_to_array("features").alias("features"), F.col("toxic").cast("double").alias("label"), "fold"),
        f"{work_dir}/features").withColumn("features", array_to_vector("features")).coalesce(4)
    if shaped.where("fold < 5").select("label").distinct().count() < 2:
        return Model(lexicon, None, None, rate)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7, maxBins=32).fit(shaped.where("fold < 5"))
    unseen = trees.transform(shaped.where("fold = 5")).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = None
    if unseen.select("label").distinct().count() == 2:
        calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(unseen)
    return Model(lexicon, trees, calibration, rate)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that ``text`` is
    toxic. It replaces a column of that name; all others stay as they are. Texts
    that are NULL or empty are scored like texts without findings."""
    if model.trees is None:
        return docs.withColumn("score", F.lit(model.base_rate))
    rest = [c for c in docs.columns if c != "score"]
    # Packed away, as the models add columns of their own.
    packed = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"))
    raw = model.trees.transform(with_features(packed, model.lexicon)).withColumn(
        "raw", vector_to_array("probability")[1])
    # Isotonic steps tie many texts; a small part of the raw output orders them.
    if model.calibration is None:
        found = raw.withColumn("score", F.col("raw"))
    else:
        found = model.calibration.transform(raw).withColumn("score", 0.98 * F.col("score") + 0.02 * F.col("raw"))
    return found.select("row.*", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one in four ids is kept from training."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text").withColumn("held_out", held_out(2, 4))
    labels = tables.read(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = fit(docs.where(~F.col("held_out")).join(labels, "doc_id"), stage.new_work_dir(spark, "toxicity"))
    return score(docs, model).select("doc_id", "held_out", "score",
                                     (F.col("score") >= 0.3).cast("int").alias("predicted"))
