"""Near-duplicate documents by SetSketch registers.

A document is the set of its runs of five words. Equal sets are one node from
the start. Each node gets 128 registers. A register keeps the least of
exponentially distributed values that the shingles draw for it, on a
logarithmic scale. The values come from consecutive intervals, one register per
interval and shingle, and drawing stops at the interval above which no register
can change. Sketches of parts can be merged by taking the larger registers, and
registers of similar sets are often equal.

1. *Bands.* Four equal registers in a row make two nodes candidates. With 32
   bands, a pair at the threshold is missed five times in a million.
2. *Hubs.* Within each bucket, nodes are first compared only with its best
   connected node. That links a group of thousands of copies with one
   comparison per copy.
3. *The rest.* Buckets that still hold several components are searched in full,
   but for nodes and pairs that two bounds rule out. A shingle that no other
   candidate has is in no intersection, so documents that only share a passage
   fall away without being paired. And two nodes share no more of their hub than
   either has of it, so a heavily edited copy is not paired with a whole group.
4. *Estimate and verify.* For each candidate pair the similarity is estimated
   jointly from both sketches by maximum likelihood. Pairs near the threshold
   or above it are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtrail.llm import buffers, graph, tables, words
from labtrail.sources import stage

SHINGLE, PERCENT = 5, 75
REGISTERS, BAND = 128, 4
LOG_BASE = np.log(1.001)
# Registers start here: values of the logarithmic scale stay within 16 bits.
OFFSET = 20_000
# Pairs estimated further than this below the threshold are not verified: five
# standard errors of an estimate from 128 registers.
MARGIN = 0.19

SKETCH = "doc_id long, n long, node binary, registers binary"
FULL = "node binary, shingles array<long>"
# A node and the hub of its bucket as a pair.
SPOKE = "least(node, hub) AS a", "greatest(node, hub) AS b"


def sketch(owner: np.ndarray, shingles: np.ndarray, n_texts: int) -> np.ndarray:
    """Registers of each text, given the distinct shingles of all texts and the
    text of each."""
    m = REGISTERS
    edges = np.append(np.log1p(np.arange(m) / (m - np.arange(m))), np.inf)
    least = np.full((n_texts, m), np.inf)
    step, first = shingles | np.uint64(1), words.mixed(shingles, 1)
    for j in range(m):
        open_texts = least.max(1) > edges[j]
        live = open_texts[owner]
        if not live.all():
            owner, shingles, step, first = owner[live], shingles[live], step[live], first[live]
        if not len(owner):
            break
        part = (words.mixed(shingles, j + 2) >> np.uint64(11)).astype(np.float64) / 2**53
        value = edges[j] - np.log1p(-part * -np.expm1(edges[j] - edges[j + 1]))
        register = ((step >> np.uint64(8) | np.uint64(1)) * np.uint64(j) + first) & np.uint64(m - 1)
        np.minimum.at(least, (owner, register.astype(np.int64)), value)
    with np.errstate(divide="ignore"):
        return np.clip(np.floor(OFFSET - np.log(least) / LOG_BASE), 0, 65535).astype(np.uint16)


def mapped(docs: DataFrame, rows: Callable[[pa.Array, list[np.ndarray]], pa.RecordBatch], schema: str) -> DataFrame:
    """``rows`` of the ids and shingle sets of slices of ``docs``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in buffers.slices(batch.column("text")):
                yield rows(batch.column("doc_id")[first:last], shingle_sets(data, bounds))

    return docs.select("doc_id", "text").mapInArrow(work, schema)


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Distinct shingles of each text, in order."""
    found = words.split(data, bounds, words.LOWERED)
    hashes, first = words.windows(found, SHINGLE)
    numbers = np.arange(len(bounds))
    at, starts = np.searchsorted(found.text[first], numbers), np.searchsorted(found.text, numbers)
    return [np.unique(hashes[at[i]:at[i + 1]]) if starts[i + 1] - starts[i] >= SHINGLE
            else hash_sequence(found.hash[starts[i]:starts[i + 1]]) for i in range(len(bounds) - 1)]


def names_of(sets: list[np.ndarray]) -> pa.Array:
    """A name of 128 bits for each set, the same for equal sets."""
    return pa.array([np.array([words.mixed(s, salt).sum(dtype=np.uint64) for salt in (1001, 1002)]).tobytes()
                     for s in sets], pa.binary())


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, pa.array(values.view(np.int64)))


def sketch_rows(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
    sizes = np.array([len(s) for s in sets], np.int64)
    registers = sketch(np.repeat(np.arange(len(ids)), sizes), np.concatenate(sets), len(ids))
    return pa.RecordBatch.from_arrays(
        [ids.cast(pa.int64()), pa.array(sizes), names_of(sets), pa.array([r.tobytes() for r in registers], pa.binary())],
        names=["doc_id", "n", "node", "registers"])


def full_rows(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
    sizes = np.array([len(s) for s in sets], np.int64)
    return pa.RecordBatch.from_arrays([names_of(sets), lists(np.concatenate(sets), sizes)], names=["node", "shingles"])


def hash_sequence(hashes: np.ndarray) -> np.ndarray:
    """The one shingle of a text of fewer words; none if it has no words."""
    total = np.full(min(len(hashes), 1), len(hashes), np.uint64)
    for h in hashes:
        total = words.mixed(total * np.uint64(words.BASE) + h)
    return total


def estimated_similarity(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
    """Most likely Jaccard similarity given both sketches and set sizes."""
    if not len(a):
        return pd.Series([], dtype="float64")
    x, y = (np.frombuffer(b"".join(s), np.uint16).reshape(len(s), -1) for s in (a, b))
    above, below = (x > y).sum(1)[:, None], (x < y).sum(1)[:, None]
    u = (n_a / (n_a + n_b)).to_numpy()[:, None]
    v = 1 - u
    j = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    scale = -np.expm1(-LOG_BASE)

    def p(share: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(share, 0, 1) * scale) / LOG_BASE, 1e-12, 1)

    up, down = p(u - v * j), p(v - u * j)
    equal = np.clip(1 - up - down, 1e-12, 1)
    fit = above * np.log(up) + below * np.log(down) + (x.shape[1] - above - below) * np.log(equal)
    return pd.Series(np.take_along_axis(j, fit.argmax(1)[:, None], 1)[:, 0])


def estimated(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs ``a, b`` with their set sizes and estimated similarity."""
    side = nodes.select("node", "n", "registers")
    estimate = F.pandas_udf(estimated_similarity, "double")
    return (pairs.join(side.toDF("a", "n_a", "r_a"), "a").join(side.toDF("b", "n_b", "r_b"), "b")
            .select("a", "b", "n_a", "n_b", estimate("r_a", "r_b", "n_a", "n_b").alias("estimate")))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Number of common shingles of the estimated pairs that may be links, and
    whether they are."""
    likely = pairs.where((F.col("n_a") * 100 >= F.col("n_b") * percent) & (F.col("n_b") * 100 >= F.col("n_a") * percent)
                         & (F.col("estimate") >= percent / 100 - MARGIN)).drop("estimate")
    union = F.col("n_a") + F.col("n_b") - F.col("common")
    return (likely.join(sets.toDF("a", "s_a"), "a").join(sets.toDF("b", "s_b"), "b")
            .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("s_a", "s_b")).alias("common"))
            .select("a", "b", "common", (F.col("common") * 100 >= union * percent).alias("linked")))


def find_groups(docs: DataFrame, work_dir: str, percent: int = PERCENT) -> DataFrame:
    """Groups of near-duplicates among ``docs`` (``doc_id, text``).

    Two rows are linked if 100 times the size of the intersection of their
    shingle sets is at least ``percent`` times that of the union. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the least id that links lead
    to) and ``kept`` (whether that is the row's own) for every row. A text of
    fewer than five words is one shingle. Texts without words and NULL texts
    are linked with nothing and kept.
    """
    rows = stage.stage_and_reload(mapped(docs, sketch_rows, SKETCH), f"{work_dir}/sketches")
    same = rows.where("n > 0").groupBy("node").agg(
        F.min_by(F.struct("n", "registers"), "doc_id").alias("s"), F.min("doc_id").alias("doc_id"))
    nodes = stage.stage_and_reload(same.select("node", "doc_id", "s.*"), f"{work_dir}/nodes")
    places = (nodes.select("node", "n", F.posexplode(band_keys("registers")).alias("band", "key"))
              .withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("band", "key"))).where("size > 1"))
    places = stage.stage_and_reload(places, f"{work_dir}/places")
    nodes = stage.stage_and_reload(nodes.join(places.select("node").distinct(), "node", "left_semi"),
                                   f"{work_dir}/candidates")
    # The list of candidates grows with the input, so it is never broadcast.
    wanted = (docs.select("doc_id", "text").join(nodes.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
              .dropDuplicates(["doc_id", "text"]))
    sets = stage.stage_and_reload(mapped(wanted, full_rows, FULL), f"{work_dir}/sets")

    weight = places.groupBy("node").agg(F.sum("size").alias("weight"))
    spokes = stage.stage_and_reload(with_hubs(places.join(weight, "node")), f"{work_dir}/spokes")
    stars = stage.stage_and_reload(estimated(
        spokes.where("node <> hub").selectExpr(*SPOKE).distinct(), nodes), f"{work_dir}/stars")
    exact = stage.stage_and_reload(verified(stars, sets, percent), f"{work_dir}/star-links")
    near = graph.components(exact.where("linked").select("a", "b"), f"{work_dir}/hub-groups")

    def common(similarity: Column) -> Column:
        return similarity / (1 + similarity) * (F.col("n_a") + F.col("n_b"))

    to_hub = stars.join(exact, ["a", "b"], "left").select(
        "a", "b", F.coalesce("common", common(F.greatest(F.col("estimate") - MARGIN, F.lit(0)))).alias("low"),
        F.coalesce("common", common(F.col("estimate") + MARGIN)).alias("high")).distinct()
    rest = stage.stage_and_reload(open_places(spokes, near, to_hub, sets, percent).join(
        nodes.select("node", band_keys("registers").alias("keys")), "node"), f"{work_dir}/rest")
    x, y = rest.alias("x"), rest.alias("y")
    # A pair that shares several buckets is taken in the first of them.
    first_band = F.array_position(F.zip_with("x.keys", "y.keys", lambda p, q: p == q), True) - 1
    common_at_most = F.least("x.of_hub", "y.of_hub") + F.least("x.others", "y.others")
    pairs = (x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.key") == F.col("y.key"))
                    & (F.col("x.node") < F.col("y.node")) & (F.col("x.root") != F.col("y.root"))
                    & (F.col("y.n") <= F.col("x.most")) & (F.col("x.n") <= F.col("y.most"))
                    & (common_at_most * (100 + percent) + 1e-3 >= (F.col("x.n") + F.col("y.n")) * percent)
                    & (first_band == F.col("x.band")))
             .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    more = verified(estimated(pairs, nodes), sets, percent).where("linked").select("a", "b")
    groups = graph.components(near.toDF("a", "b").union(more), f"{work_dir}/groups")

    named = rows.select("doc_id", "n", "node").join(groups, "node", "left").withColumn(
        "root", F.when(F.col("n") > 0, F.coalesce("root", "node")))
    least = named.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    component = F.coalesce("least", "doc_id")
    return named.join(least, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def band_keys(registers: str) -> Column:
    """One key for each band of registers, the same where all of them are equal."""
    width = 2 * BAND
    return F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.xxhash64(
        F.substring(F.col(registers), i * width + 1, F.lit(width))))


def with_hubs(places: DataFrame) -> DataFrame:
    """``places`` with the node of greatest ``weight`` in each bucket as its ``hub``."""
    hubs = places.groupBy("band", "key").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    return places.join(hubs, ["band", "key"]).select("band", "key", "node", "n", "hub")


def open_places(places: DataFrame, groups: DataFrame, to_hub: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Places in buckets that hold several groups, without nodes that can have no
    partner in their bucket.

    If ``u`` of a node's ``n`` shingles occur in no other candidate, a partner
    of size ``s`` shares at most ``n - u`` of them, and the union has at least
    ``s + u``. So ``s`` is at most ``100 (n - u) / percent - u``.

    ``of_hub`` is the greatest number of shingles that a node can share with the
    hub of the bucket, and ``others`` how many more it can share with any node.
    """
    labelled = places.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = (labelled.groupBy("band", "key").agg(F.min("root").alias("r0"), F.max("root").alias("r1"))
             .where("r0 <> r1").select("band", "key"))
    several = labelled.join(mixed, ["band", "key"])
    asked = several.select("node").distinct()
    alone = (sets.join(asked, "node").select(F.xxhash64("node").alias("holder"), F.explode("shingles").alias("shingle"))
             .groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"), F.min("holder").alias("holder"))
             .where("holders = 1").groupBy("holder").agg(F.count(F.lit(1)).alias("u")))
    bounded = (several.join(alone, F.xxhash64("node") == F.col("holder"), "left").withColumn("u", F.coalesce("u", F.lit(0)))
               .withColumn("most", (F.col("n") - F.col("u")) * (100 / percent) - F.col("u") + 1e-6)
               .where(F.col("most") >= F.col("n") * (percent / 100)))
    least = bounded.groupBy("band", "key").agg(F.min("n").alias("least"), F.count(F.lit(1)).alias("left")).where("left > 1")
    left = bounded.join(least, ["band", "key"]).where("least <= most")
    # A hub has no entry of its own, and shares all its shingles with itself.
    return left.selectExpr("*", *SPOKE).join(to_hub, ["a", "b"], "left").select(
        "band", "key", "node", "root", "n", "most", F.coalesce("high", "n").alias("of_hub"),
        F.greatest(F.col("n") - F.coalesce("low", "n") - F.col("u"), F.lit(0)).alias("others"))


def drop_near_duplicates(docs: DataFrame, work_dir: str, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the
    least id. All columns stay. Of rows equal in id and text one stays; rows with
    a NULL id are no group and stay if any of them does."""
    kept = find_groups(docs, work_dir, percent).where("kept").select("doc_id").distinct().alias("kept")
    mark = "_text_of_near_duplicate"
    # Rows are dealt by id for the join already, so those that repeat one meet without another shuffle.
    named = (docs.where(F.col("doc_id").isNotNull()).alias("docs").join(kept, F.col("docs.doc_id") == F.col("kept.doc_id"), "left_semi")
             .withColumn(mark, F.xxhash64("text")).dropDuplicates(["doc_id", mark]).drop(mark))
    nameless = docs.where(F.col("doc_id").isNull()).alias("docs").join(
        kept, F.col("docs.doc_id").eqNullSafe(F.col("kept.doc_id")), "left_semi")
    return named.union(nameless)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return find_groups(tables.read(spark, tables_dir, "documents"), stage.new_work_dir(spark, "near-duplicates"))
