"""Exact top-k search by distributed histogram selection.

Every query is scored against every vector, in tiles of a block of queries and
a block of vectors. What travels between tasks are histograms, not scores: a
tile counts its best ``k`` scores of each query in wide bins, the counts are
added up over all tiles, and the bin that holds the k-th best score is found.
The next round looks only inside that bin with narrower bins, until a bin is a
single value. Each query then knows its k-th best score and how many vectors
with just that score it still needs. A last pass returns the vectors above the
value and, among ties, those with the smallest ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtrail.llm import tables
from labtrail.sources import stage

# Vectors and queries in a tile, queries scored at once, widths of the bins.
TILE_VECTORS, TILE_QUERIES, AT_ONCE = 8192, 2048, 256
BIN_WIDTHS = (1 << 24, 1 << 12, 1)
FLOOR = -(1 << 62)


def scores(queries: pa.Table, vectors: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of some queries and their inner products with all vectors of a
    tile. A query's own row and vectors of another length score ``FLOOR``.

    Floating point is exact for whole numbers below 2**53; larger sums are
    added up as 64-bit integers.
    """
    rows = vectors["row"].to_numpy()
    sizes, wanted = (np.diff(t["v"].combine_chunks().offsets.to_numpy()) for t in (vectors, queries))
    for size in np.unique(wanted):
        here, asked = np.flatnonzero(sizes == size), np.flatnonzero(wanted == size)
        v = vectors["v"].combine_chunks().take(pa.array(here)).flatten().to_numpy().reshape(len(here), size)
        q = queries["v"].combine_chunks().take(pa.array(asked)).flatten().to_numpy().reshape(len(asked), size)
        top = max(np.abs(v).max(initial=0), 1) * max(np.abs(q).max(initial=0), 1) * max(size, 1)
        kind = np.float64 if top < 2**53 else np.int64
        v = v.astype(kind).T
        for at in range(0, len(asked), AT_ONCE):
            part = asked[at:at + AT_ONCE]
            found = np.full((len(part), len(rows)), FLOOR, np.int64)
            found[:, here] = q[at:at + AT_ONCE].astype(kind) @ v
            found[rows[None, :] == queries["row"].to_numpy()[part][:, None]] = FLOOR
            yield part, found


def tiles(vectors: DataFrame, queries: DataFrame, grid: tuple[int, int]) -> tuple[DataFrame, DataFrame]:
    """Both tables with a ``tile``: a vector goes to one tile per query block, a
    query to one tile per vector block."""
    down, across = grid

    def deal(table: DataFrame, own: int, others: int, number: Column) -> DataFrame:
        block = F.pmod(F.xxhash64("row"), F.lit(own))
        return (table.withColumn("_own", block).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .withColumn("tile", number).drop("_own", "_other"))

    return (deal(vectors, across, down, F.col("_other") * across + F.col("_own")),
            deal(queries, down, across, F.col("_own") * across + F.col("_other")))


def search(vectors: DataFrame, is_query: Column, k: int, work_dir: str) -> DataFrame:
    """The ``k`` best vectors of every query.

    ``vectors`` has ``vec_id`` and ``v``, an array of whole numbers without
    NULLs. Rows for which ``is_query`` holds are queries as well. Returns
    ``query_id, rank, vec_id, score``, ties going to the smaller id. A query
    with fewer than ``k`` other vectors of its length gets them all. Rows that
    repeat an id are vectors of their own. NULL arrays take no part.
    """
    stored = stage.stage_and_reload(
        vectors.where(F.col("v").isNotNull()).select("vec_id", "v", is_query.alias("asked"))
        .withColumn("row", F.monotonically_increasing_id()), f"{work_dir}/vectors")
    asked = stage.read_stage(stored.sparkSession, f"{work_dir}/vectors").where("asked").select("row", F.col("vec_id").alias("query_id"), "v")
    n_vectors, n_queries = stored.count(), asked.count()
    grid = (-(-n_queries // TILE_QUERIES) or 1, -(-n_vectors // TILE_VECTORS) or 1)
    state = asked.select("row", F.lit(FLOOR + 1).alias("low"), F.lit(-FLOOR).alias("high"), F.lit(k).alias("need"))

    def tile_pairs(state: DataFrame):
        sides = tiles(stored.select("row", "vec_id", "v"), asked.join(state, "row"), grid)
        left, right = (side.groupBy("tile") for side in sides)
        return left.cogroup(right)

    def counted(width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def count(vectors: pa.Table, queries: pa.Table) -> pa.Table:
            rows, bins = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            low, high = queries["low"].to_numpy(), queries["high"].to_numpy()
            for part, found in scores(queries, vectors):
                found[(found < low[part, None]) | (found >= high[part, None])] = FLOOR
                best = np.partition(found, -k, axis=1)[:, -k:] if found.shape[1] > k else found
                at, which = np.nonzero(best > FLOOR)
                rows.append(queries["row"].to_numpy()[part][at])
                bins.append(best[at, which] // width)
            return pa.table({"row": np.concatenate(rows), "bin": np.concatenate(bins)})
        return count

    for turn, width in enumerate(BIN_WIDTHS):
        down = Window.partitionBy("row").orderBy(F.col("bin").desc())
        filled = (tile_pairs(state).applyInArrow(counted(width), "row long, bin long")
                  .groupBy("row", "bin").agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("upto", F.sum("n").over(down)))
        reached = (filled.join(state.select("row", "need"), "row").where("upto >= need and upto - n < need")
                   .select("row", (F.col("bin") * width).alias("low"), ((F.col("bin") + 1) * width).alias("high"),
                           (F.col("need") - (F.col("upto") - F.col("n"))).cast("int").alias("need")))
        # A query that never reaches k keeps the widest range and takes all.
        state = stage.stage_and_reload(
            asked.select("row").join(reached, "row", "left").select(
                "row", F.coalesce("low", F.lit(FLOOR + 1)).alias("low"), F.coalesce("high", F.lit(-FLOOR)).alias("high"),
                F.coalesce("need", F.lit(k)).alias("need")), f"{work_dir}/round-{turn}")

    def take(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query": [], "query_id": [], "vec_id": [], "score": []}
        ids = vectors["vec_id"].to_numpy(zero_copy_only=False)
        by_id = np.argsort(ids, kind="stable")
        low = queries["low"].to_numpy()
        for part, found in scores(queries, vectors):
            for q, line in zip(part, found, strict=True):
                above = by_id[line[by_id] >= low[q]]
                best = above[np.argsort(-line[above], kind="stable")][:k]
                out["query"].append(np.full(len(best), queries["row"][q].as_py()))
                out["query_id"].append(np.full(len(best), queries["query_id"][q].as_py()))
                out["vec_id"].append(ids[best])
                out["score"].append(line[best])
        return pa.table({c: np.concatenate([np.empty(0, np.int64), *v]).astype(np.int64) for c, v in out.items()})

    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
    return (tile_pairs(state).applyInArrow(take, "query long, query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_numbers(embedding: str, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; NULL if the vector is NULL or
    any component is NULL or not finite."""
    fine = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products of every 50th embedding with all others."""
    vectors = tables.read(spark, tables_dir, "embeddings").select("vec_id", whole_numbers("embedding").alias("v"))
    return search(vectors.where(F.col("vec_id").isNotNull()), F.col("vec_id") % 50 == 0, 5,
                  stage.new_work_dir(spark, "top-k"))
