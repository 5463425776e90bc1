"""Mixing sources to target weights.

The mix has a size in words, a weight per source and a limit on how often a
source may be repeated. Three steps give every document its share:

1. *Targets.* Weights share the mix; a source whose share is above
   ``max_repeats`` times its own size stops there, and the excess is shared
   again by weight among the others.
2. *Seats.* The mix is cut into blocks of ``block_words`` words, and the
   blocks are seats that sources win by the Sainte-Lague rule: seat number
   ``j`` (from 0) of a source has the quotient ``target / (2 j + 1)``, and the
   highest quotients win. Each source's seats are then dealt by the same rule
   to its shards (documents are spread over shards by a hash of their id).
3. *Selection.* A shard lays its documents end to end in a seeded order. It
   takes all of its words as often as its seats allow, and for the remainder
   takes blocks spaced evenly from a seeded start. Which words of a document
   fall in taken blocks follows from its position alone, so no block is ever a
   row. The mix holds each document as often as it is taken whole, and the
   words of its taken blocks once more.

Only sums per source and per (source, shard) are sorted or ranked. A source
that holds most rows is split over all shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtrail.llm import tables

WEIGHT_CYCLE = (5, 2, 1)
MIX_FRACTION = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 16
SHARDS = 256
SEED = 17


def cycle_weights(sources: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Add ``weight``: the values of ``cycle``, repeating, over the sources in
    code-point order with NULL last. ``sources`` has one row per source."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    position = (F.row_number().over(order) - 1) % len(cycle)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), position + 1))


def share_targets(sources: DataFrame, mix_words: Column, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``.

    Sources are ordered by the price at which their limit binds (limit divided
    by weight). A source is at its limit when the words left after all earlier
    limits, shared by the weights from it onwards, reach its own price.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy("_price", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    free = F.when(~F.col("_full"), F.col("weight"))
    left = F.col("_mix") - F.coalesce(F.sum(F.when(F.col("_full"), F.col("_limit"))).over(everything), F.lit(0.0))
    return (sources
            .withColumn("_mix", mix_words.cast("double"))
            .withColumn("_limit", limit)
            .withColumn("_price", F.col("_limit") / F.col("weight"))
            .withColumn("_left", F.col("_mix") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
            .withColumn("_full", F.col("_left") / F.sum("weight").over(onward) >= F.col("_price"))
            .withColumn("target", F.when(F.col("_full"), F.col("_limit"))
                        .otherwise(left * F.col("weight") / F.sum(free).over(everything)))
            .drop("_mix", "_limit", "_price", "_left", "_full"))


def apportion(shares: DataFrame, group: list[str], key: list[str], share: str, seats: Column) -> DataFrame:
    """Give ``seats`` (one number per group) to the rows of each group by the
    highest quotients ``share / (2 j + 1)``; adds ``seats``.

    Dividing every share by the mean share of a seat and rounding is the same
    rule at a slightly wrong price. It misses the wanted number by at most half
    the rows of the group, and a row then moves by no more than its part of
    that miss and one seat. Only those contested seats are ranked.
    """
    whole = Window.partitionBy(*group)
    rows = (shares.withColumn("_wanted", seats)
            .withColumn("_total", F.sum(share).over(whole))
            .withColumn("_n", F.count(F.lit(1)).over(whole))
            .withColumn("_fair", F.when(F.col("_total") > 0, F.col(share) * F.col("_wanted") / F.col("_total"))
                        .otherwise(0.0))
            .withColumn("_move", F.when(F.col(share) > 0,
                                        F.ceil(F.col("_n") * F.col(share) / (2 * F.col("_total"))) + 1)
                        .otherwise(0))
            .withColumn("_sure", F.greatest(F.lit(0), F.round("_fair").cast("long") - F.col("_move")))
            .withColumn("_open", F.col("_wanted") - F.sum("_sure").over(whole)))
    contested = (rows.where(F.col(share) > 0)
                 .withColumn("_seat", F.explode(F.sequence(
                     F.col("_sure"), F.round("_fair").cast("long") + F.col("_move")))))
    quotient = F.col(share) / (2 * F.col("_seat") + 1)
    best = Window.partitionBy(*group).orderBy(quotient.desc(), *[F.col(k).asc_nulls_last() for k in key], "_seat")
    won = (contested.withColumn("_rank", F.row_number().over(best))
           .where(F.col("_rank") <= F.col("_open"))
           .groupBy(*{*group, *key}).agg(F.count(F.lit(1)).alias("_won")))
    joined = rows.alias("r").join(won.alias("w"), on=[F.col(f"r.{k}").eqNullSafe(F.col(f"w.{k}"))
                                                      for k in {*group, *key}], how="left")
    kept = [F.col(f"r.{c}") for c in shares.columns]
    return joined.select(*kept, (F.col("r._sure") + F.coalesce(F.col("w._won"), F.lit(0))).alias("seats"))


def mix_parts(docs: DataFrame, mix_fraction: float = MIX_FRACTION, cycle: tuple[int, ...] = WEIGHT_CYCLE,
              max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS, shards: int = SHARDS,
              seed: int = SEED) -> DataFrame:
    """Share a mix of ``mix_fraction`` times all words among the documents.

    ``docs`` has ``doc_id, source, size``; other columns are kept, and names
    that start with an underscore are for this function's own use. Adds
    ``source_size``, ``target`` (of the row's source) and ``taken``, what the
    mix takes from the row: ``passes``, how often all of its words, and
    ``ranges``, the words taken once more, each from word ``first`` (from 0) to
    before word ``end``. No word is taken more than ``max_repeats`` times.

    A NULL source is a source of its own. A NULL size counts as 0, and such
    rows and sources get 0. Rows that repeat an id each count for themselves.
    An empty table gives an empty result.
    """
    mark = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size"))
    placed = (docs.withColumn("size", F.coalesce(F.col("size"), F.lit(0)).cast("long"))
              .withColumn("_mark", mark).withColumn("_shard", F.pmod(F.col("_mark"), F.lit(shards)).cast("int")))
    by_shard = placed.groupBy("source", "_shard").agg(F.sum("size").alias("_shard_size"))
    by_source = by_shard.groupBy("source").agg(F.sum("_shard_size").alias("source_size"))
    mix = F.sum("source_size").over(Window.partitionBy()) * F.lit(mix_fraction)
    targets = share_targets(cycle_weights(by_source, cycle), mix, max_repeats).withColumn("_all", F.lit(0))
    all_seats = F.round(F.sum("target").over(Window.partitionBy("_all")) / block_words).cast("long")
    per_source = apportion(targets, ["_all"], ["source"], "target", all_seats).withColumnRenamed("seats", "_seats")

    shard_rows = by_shard.alias("h").join(
        per_source.alias("s"), F.col("h.source").eqNullSafe(F.col("s.source"))).select(
        "h.source", "h._shard", "h._shard_size", "s.source_size", "s.target", "s._seats")
    quotas = apportion(shard_rows, ["source"], ["_shard"], "_shard_size", F.col("_seats"))

    line = Window.partitionBy("source", "_shard").orderBy("_mark", "doc_id", "size")
    laid = placed.withColumn("_end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    rows = laid.alias("d").join(quotas.alias("q"), F.col("d.source").eqNullSafe(F.col("q.source"))
                                & (F.col("d._shard") == F.col("q._shard")))
    # A source at its limit is taken whole; rounding to blocks would only lose words.
    limit = F.col("q._shard_size") * max_repeats
    words = F.when(F.col("q.target") >= F.col("q.source_size") * max_repeats, limit).otherwise(
        F.least(F.col("q.seats") * block_words, limit))
    capacity = F.greatest(F.col("q._shard_size"), F.lit(1))
    passes = F.floor(words / capacity)
    rest = words - passes * F.col("q._shard_size")
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("q.source"), F.col("q._shard")), F.lit(1000)) / 1000

    def is_taken(block: Column) -> Column:
        """Whether a block of the shard is among the evenly spaced ones."""
        ratio = rest / capacity
        return F.floor((block + 1) * ratio + start) > F.floor(block * ratio + start)

    begin = F.col("d._end") - F.col("d.size")
    touched = F.when((F.col("d.size") > 0) & (rest > 0), F.sequence(
        F.floor(begin / block_words), F.floor((F.col("d._end") - 1) / block_words)))
    ranges = F.transform(F.filter(touched, is_taken), lambda block: F.struct(
        F.greatest(block * block_words - begin, F.lit(0)).cast("int").alias("first"),
        F.least((block + 1) * block_words - begin, F.col("d.size")).cast("int").alias("end")))
    taken = F.struct(F.when(F.col("d.size") > 0, passes).otherwise(0).cast("int").alias("passes"),
                     F.coalesce(ranges, F.array().cast("array<struct<first:int,end:int>>")).alias("ranges"))
    names = [F.col(f"d.{c}") for c in docs.columns if c not in ("source_size", "target", "taken")]
    return rows.select(*names, F.col("q.source_size").cast("long").alias("source_size"),
                       F.col("q.target").alias("target"), taken.alias("taken"))


def words_in(ranges: Column) -> Column:
    return F.aggregate(ranges, F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["first"])


def mix_sources(docs: DataFrame, **options: object) -> DataFrame:
    """``mix_parts`` with ``taken`` as a number of words, repeats counted."""
    return mix_parts(docs, **options).withColumn(
        "taken", F.col("taken.passes") * F.col("size") + words_in(F.col("taken.ranges")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150% of all documents takes from each document."""
    docs = tables.read(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", tables.word_count("text").alias("size"))
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")


def cut_words(text: Column, ranges: Column) -> Column:
    """The words of a text in ``ranges``, with the white space between them."""
    words = F.regexp_extract_all(text, F.lit(f"[^{tables.WORD_BREAKS[1:]}+{tables.WORD_BREAKS}*"), F.lit(0))
    cut = tables.let(words, lambda w: F.array_join(F.flatten(F.transform(
        ranges, lambda r: F.slice(w, r["first"] + 1, r["end"] - r["first"]))), ""))
    return F.regexp_replace(cut, tables.WORD_BREAKS + r"+\z", "")


def take_mix(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself, made of ``docs`` (``doc_id, source, text`` and more).

    A document is one row for each time it is taken whole, and one more row with
    the words of its taken ranges, if any. All columns stay; ``size`` (words of
    the document), ``target`` and ``taken`` (words of the row) are added, or
    replace columns of these names.

    Shares are worked out on ids and sizes alone. Rows equal in id, source and
    text share one answer.
    """
    mark = F.xxhash64("source", "text")
    sized = docs.select("doc_id", "source", mark.alias("_text"), tables.word_count("text").alias("size"))
    shares = (mix_parts(sized, **options).dropDuplicates(["doc_id", "_text"])
              .select(F.col("doc_id").alias("_id"), "_text", "size", "target", "taken.*")
              .where((F.col("passes") > 0) | (F.size("ranges") > 0))
              .select("_id", "_text", F.struct("size", "target", "passes", "ranges").alias("_share")))
    kept = docs.drop("size", "target", "taken")
    # Packed away, so that no column of the caller meets one of ours.
    packed = kept.select(F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("_row"), "doc_id", "text", mark.alias("_mark"))
    joined = packed.join(shares, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_mark") == F.col("_text")))
    ranges = F.col("_share.ranges")
    whole = F.struct(F.col("text").alias("text"), F.col("_share.size").alias("taken"))
    part = F.struct(cut_words(F.col("text"), ranges).alias("text"), words_in(ranges).alias("taken"))
    copies = F.concat(F.array_repeat(whole, F.col("_share.passes")),
                      F.when(F.size(ranges) > 0, F.array(part)).otherwise(F.array_repeat(whole, 0)))
    names = [F.col("_copy.text").alias("text") if c == "text" else F.col(f"_row.`{c}`") for c in kept.columns]
    return joined.withColumn("_copy", F.explode(copies)).select(
        *names, "_share.size", "_share.target", "_copy.taken")
