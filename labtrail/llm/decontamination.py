"""Benchmark decontamination through templates.

A copied test question is easy to miss once its numbers or names are changed.
Texts are therefore compared as templates: numbers, names and units become
typed placeholders, and everything else is lower-cased. Windows of template
words are hash-joined between the benchmark and the documents. Windows that
share an alignment form an occurrence of an item, and its slots (the words
behind the placeholders) must be consistent: each value in the item stands for
one value in the document and the other way round, as it does when a question
is given new parameters.

A phrase that many texts use is no copy of an item that begins with it. An
occurrence therefore counts only if its matched windows cover ``min_share`` of
the item's words. A word put in or left out ends one alignment and begins
another close by, so such neighbours are measured together.

Little is left of a template that is mostly placeholders, such as a list of
numbers. Such windows are compared by their original words, and so are whole
items that are no longer than a window.

Windows start at every word of both sides, so no shared run of ``window`` words
is missed and every slot near one is compared. With a larger ``stride``,
documents are read at every ``stride`` words only: shorter runs are then found
or missed by position, and slots between the windows are not compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtrail.llm import tables

WINDOW, STRIDE = 8, 1
# Windows with fewer ordinary words than this are compared by their original
# words, and items with fewer words are no more than a phrase.
MIN_LITERALS = 4
# Part of an item's words that a document must hold.
MIN_SHARE = 0.6

# Units that stand behind a number.
UNITS = ("mm", "cm", "m", "km", "in", "ft", "mi", "miles", "meters", "metres", "g", "kg", "mg", "lb", "lbs", "oz",
         "ml", "l", "liters", "litres", "s", "sec", "seconds", "min", "minutes", "h", "hours", "days", "weeks",
         "months", "years", "%", "percent", "$", "usd", "eur", "dollars", "euros", "cents", "c", "f", "degrees")


def templated(text: Column) -> Column:
    """The text with typed placeholders. White space stays where it is, so
    template words and original words match one to one."""
    units = "|".join(u.replace("$", r"\$") for u in UNITS)
    steps = (
        (r"[0-9]+(?:[.,:/][0-9]+)*", "<number>"),
        (rf"(<number>\s?)(?i:{units})(?![\p{{L}}\p{{N}}])", "$1<unit>"),
        (r"(?<=[\p{Ll},;>] )\p{Lu}[\p{Ll}'-]+\b", "<name>"),
        (r"(?<=[\p{L}>])[.,;:!?\"')*#&%$]+", ""),
    )
    for pattern, by in steps:
        text = F.regexp_replace(text, pattern, by)
    return F.lower(text)


def template_windows(rows: DataFrame, keys: list[str], window: int, stride: int, min_literals: int,
                     runs: Callable[[Column], list[tuple[Column, Column]]]) -> DataFrame:
    """Every ``stride``-th window of ``text``, and further runs of words.

    Has ``keys``, ``at`` (word position), ``n`` (words), ``hash``, ``slots``
    (the original words behind its placeholders) and ``size`` (words of the
    text). The hash is that of the template. If fewer than ``min_literals`` words
    of a window are ordinary ones, all its original words are hashed, and are
    its slots.

    ``runs`` gives, for the number of words of a text, pairs of a length and the
    starts of runs of that length. They are hashed by their original words and
    have no slots.
    """
    text = F.btrim(F.coalesce(F.col("text"), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    edges = r"^[^\p{L}\p{N}]+(?=.*[\p{L}\p{N}])|(?<=[\p{L}\p{N}%$])[^\p{L}\p{N}%$]+$"

    def with_slots(template: Column) -> Column:
        words = F.split(template, r"\s+")
        behind = F.when(F.contains(template, F.lit("<")), F.zip_with(
            F.split(text, r"\s+"), words, lambda raw, t: F.when(
                F.contains(t, F.lit("<")), F.lower(F.regexp_replace(raw, edges, "")))))
        return tables.let(F.struct(words.alias("template"), behind.alias("slots")), cut)

    def original(words: Column, start: Column, n: Column) -> Column:
        template = F.slice(words["template"], start + 1, n)
        return F.when(words["slots"].isNull(), template).otherwise(F.zip_with(
            F.slice(words["slots"], start + 1, n), template, lambda slot, t: F.coalesce(slot, t)))

    def cut(words: Column) -> Column:
        size = F.size(words["template"])
        starts = F.when(size >= window, F.sequence(F.lit(0), size - window, F.lit(stride)))
        none = F.array().cast("array<string>")

        def entry(at: Column, n: Column, code: Column, slots: Column) -> Column:
            return F.struct(at.alias("at"), n.alias("n"), code.alias("hash"), slots.alias("slots"), size.alias("size"))

        def at_window(i: Column) -> Column:
            slots = F.coalesce(F.array_compact(F.slice(words["slots"], i + 1, window)), none)
            n = F.lit(window)
            return tables.let(slots, lambda found: F.when(
                window - F.size(found) >= min_literals,
                entry(i, n, F.xxhash64(F.slice(words["template"], i + 1, n)), found)).otherwise(
                tables.let(original(words, i, n), lambda plain: entry(i, n, F.xxhash64(n, plain), plain))))

        def of_length(n: Column, places: Column) -> Column:
            return F.transform(places, lambda i: entry(i, n, F.xxhash64(n, original(words, i, n)), none))

        further = [of_length(n, places) for n, places in runs(size)]
        return F.flatten(F.array_compact(F.array(F.transform(starts, at_window), *further)))

    return rows.select(*keys, F.explode(tables.let(templated(text), with_slots)).alias("w")).select(*keys, "w.*")


def one_to_one(pairs: Column) -> Column:
    """Whether (item value, document value) pairs map each value to one value."""
    distinct = F.array_distinct(pairs)
    return ((F.size(F.array_distinct(F.transform(distinct, lambda p: p["a"]))) == F.size(distinct))
            & (F.size(F.array_distinct(F.transform(distinct, lambda p: p["b"]))) == F.size(distinct)))


def occurrences(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, stride: int = STRIDE,
                min_literals: int = MIN_LITERALS, min_share: float = MIN_SHARE) -> DataFrame:
    """Benchmark items found in documents.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``.
    Returns one row per occurrence: ``doc_id``, ``text_hash`` (of the
    document's text), ``item_id``, ``at`` (first matched word), ``n_words``
    (words from the first to the end of the last matched window) and
    ``changed`` (whether slots hold other values than the item's).

    Texts that are NULL or empty match nothing. Items with fewer than
    ``min_literals`` words match only documents with no other words. Matches
    on less than ``min_share`` of an item's words are left out. Rows equal in id
    and text give the same occurrence once.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    filled = benchmark.select("item_id", "text").where(F.regexp_like("text", F.lit(r"\S")))
    items = template_windows(filled, ["item_id"], window, 1, min_literals, lambda size: [
        (size, F.when(size <= window, F.array(F.lit(0))))]).dropDuplicates()
    # At most one length for each word of a window.
    lengths = sorted(r["size"] for r in items.where(F.col("size") <= window).select("size").distinct().collect())
    scanned = template_windows(keyed, ["doc_id", "text_hash"], window, stride, min_literals, lambda size: [
        (F.lit(n), F.when(size >= n, F.sequence(F.lit(0), size - n)) if n >= min_literals
         else F.when(size == n, F.array(F.lit(0)))) for n in lengths])
    pairs = F.zip_with("i.slots", "d.slots", lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    matched = (scanned.alias("d").join(items.alias("i"), F.col("d.hash") == F.col("i.hash"))
               .where(F.size("d.slots") == F.size("i.slots"))
               .select("d.doc_id", "d.text_hash", "i.item_id", F.col("d.at").alias("at"),
                       (F.col("d.at") - F.col("i.at")).alias("_shift"), pairs.alias("_pairs"),
                       F.struct("i.at", "i.n").alias("_item_at"), F.col("i.size").alias("_item_size")))
    aligned = (matched.groupBy("doc_id", "text_hash", "item_id", "_item_size", "_shift")
               .agg(F.min("at").alias("at"), F.max(F.col("at") + F.col("_item_at.n")).alias("_end"),
                    F.flatten(F.collect_set("_pairs")).alias("_pairs"), F.collect_set("_item_at").alias("_item_at"))
               .where(one_to_one(F.col("_pairs"))))
    # Alignments less than a window apart are one occurrence with words put in or left out.
    item = ["doc_id", "text_hash", "item_id", "_item_size"]
    by_shift = Window.partitionBy(*item).orderBy("_shift")
    apart = F.coalesce(F.col("_shift") - F.lag("_shift").over(by_shift) >= window, F.lit(True))
    found = (aligned.withColumn("_apart", apart.cast("int"))
             .withColumn("_part", F.sum("_apart").over(by_shift.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy(*item, "_part")
             .agg(F.min("at").alias("at"), (F.max("_end") - F.min("at")).alias("n_words"),
                  F.max(F.exists("_pairs", lambda p: p["a"] != p["b"])).alias("changed"),
                  F.flatten(F.collect_set("_item_at")).alias("_item_at")))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        F.array_distinct("_item_at"), lambda i: F.sequence(i["at"], i["at"] + i["n"] - 1)))))
    return (found.where(covered >= F.col("_item_size") * min_share)
            .select("doc_id", "text_hash", "item_id", "at", "n_words", "changed"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item. All columns
    stay, and so do NULL and empty texts."""
    found = occurrences(docs.select("doc_id", "text"), benchmark, **options).select("doc_id", "text_hash").distinct()
    return docs.alias("docs").join(found.alias("found"), F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id"))
                                   & (F.xxhash64("docs.text") == F.col("found.text_hash")), "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and how much of the
    text they take."""
    found = occurrences(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "benchmark"))
    return found.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.count(F.lit(1)).alias("n_occurrences"),
        F.max("n_words").cast("long").alias("longest_words"), F.max("changed").alias("any_changed"))
