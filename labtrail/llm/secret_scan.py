"""Secret scans with multipart credential linking.

Strong patterns stand alone: values assigned to a secret's name, access key
ids and long hexadecimal strings. Weak candidates mean little by themselves:
a user name, a bare 40-character key, a host address. They are reported only
when the parts that complete a credential lie in the same scope, that is, at
most ``scope_chars`` characters away in the same text:

* an identifier needs a secret,
* a bare key value needs an identifier,
* an endpoint needs both an identifier and a secret.

The interval join runs over the ordered parts of a text with window functions:
each candidate sees the nearest part of each class before and after it, so no
pairs are formed. Only texts that hold a weak candidate take part in it.

Positions are code points, counted from 0, with the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtrail.llm import tables

SCOPE_CHARS = 200

# Kind -> (pattern, group whose length counts, least length), in report order.
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
WEAK = {
    "user": (r"""(?i)\b(?:user(?:name)?|login|client_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]+""", 0, 6),
    "key": (r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    "endpoint": (r"\b[a-z][a-z0-9+.-]{1,20}://[A-Za-z0-9.-]+(?::[0-9]{1,5})?", 0, 8),
}
# The class of credential part that a kind can stand for.
IDENTIFIERS, SECRETS = ("access", "user"), ("assign", "hex", "key")
KINDS = (*STRONG, *WEAK)


def found_spans(text: Column, kind: str) -> Column:
    """Array of ``(start, end, kind)`` of the matches of a kind, in order.

    The text between matches comes from splitting at the same pattern; adding
    up the lengths of gaps and matches gives the positions.
    """
    pattern, group, least = (STRONG | WEAK)[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = matches if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.transform(F.split(text, pattern), F.length).alias("gap"),
                          F.transform(matches, F.length).alias("size"),
                          F.transform(counted, F.length).alias("counted"))
    nothing = F.array().cast("array<struct<start:int,end:int,counted:int>>")
    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))

    def step(so_far: Column, piece: Column) -> Column:
        begin = so_far["at"] + piece["gap"]
        end = begin + F.coalesce(piece["size"], F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), piece["counted"].alias("counted"))
        return F.struct(end.alias("at"), F.when(piece["counted"] >= least, F.concat(so_far["spans"], F.array(span)))
                        .otherwise(so_far["spans"]).alias("spans"))

    spans = F.aggregate(pieces, start, step, lambda done: done["spans"])
    tagged = F.transform(spans, lambda s: F.struct(s["start"], s["end"], F.lit(KINDS.index(kind)).alias("kind")))
    empty = F.array().cast("array<struct<start:int,end:int,kind:int>>")
    return F.when(F.regexp_like(text, F.lit(pattern)), tagged).otherwise(empty)


def near(spans: DataFrame, kinds: tuple[str, ...], scope_chars: int) -> Column:
    """Whether a part of one of ``kinds`` lies within the scope of the row's
    span, looking at the nearest such part on either side."""
    of_kind = F.col("kind").isin([KINDS.index(k) for k in kinds])
    line = Window.partitionBy("_row").orderBy("start", "kind")
    last_end = F.max(F.when(of_kind, F.col("end"))).over(line.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.first(F.when(of_kind, F.col("start")), ignorenulls=True).over(
        line.rowsBetween(1, Window.unboundedFollowing))
    return (F.coalesce(F.col("start") - last_end <= scope_chars, F.lit(False))
            | F.coalesce(next_start - F.col("end") <= scope_chars, F.lit(False)))


def scan(docs: DataFrame, scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """Secrets of every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id``, ``text_hash`` (identifies the row's text), ``base``
    (spans of the strong patterns) and ``spans`` (these and the linked weak
    candidates), both arrays of ``(start, end, kind)`` ordered by start and
    then by kind, where ``kind`` is a position in ``KINDS``. A NULL text counts
    as empty and gives empty arrays. Rows equal in id and text give one row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    strong = F.array_sort(F.concat(*[found_spans(text, k) for k in STRONG]))
    weak = F.concat(*[found_spans(text, k) for k in WEAK])
    rows = (docs.select("doc_id", F.xxhash64(text).alias("text_hash"), strong.alias("base"), weak.alias("_weak"))
            .withColumn("_row", F.struct("doc_id", "text_hash")))
    parts = (rows.where(F.size("_weak") > 0).dropDuplicates(["_row"])
             .select("_row", F.explode(F.concat("base", "_weak")).alias("s")).select("_row", "s.*"))
    has_identifier, has_secret = near(parts, IDENTIFIERS, scope_chars), near(parts, SECRETS, scope_chars)
    complete = (F.when(F.col("kind") == KINDS.index("user"), F.col("_secret"))
                .when(F.col("kind") == KINDS.index("key"), F.col("_identifier"))
                .when(F.col("kind") == KINDS.index("endpoint"), F.col("_identifier") & F.col("_secret")))
    linked = (parts.withColumns({"_identifier": has_identifier, "_secret": has_secret}).where(complete)
              .groupBy("_row").agg(F.collect_list(F.struct("start", "end", "kind")).alias("_linked")))
    whole = rows.alias("r").join(linked.alias("l"), F.col("r._row").eqNullSafe(F.col("l._row")), "left")
    none = F.array().cast("array<struct<start:int,end:int,kind:int>>")
    return whole.select("r.doc_id", "r.text_hash", "r.base",
                        F.array_sort(F.concat("r.base", F.coalesce("l._linked", none))).alias("spans"))


def as_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``.

    Overlapping spans become one placeholder. Rows without secrets, NULL texts
    and all other columns stay as they are, and every row stays.
    """
    found = (scan(docs.select("doc_id", "text"), scope_chars).where(F.size("spans") > 0)
             .select("doc_id", "text_hash", "spans").dropDuplicates(["doc_id", "text_hash"]))
    here = F.xxhash64(F.coalesce(F.col("d.text"), F.lit("")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))

    def step(so_far: Column, span: Column) -> Column:
        gap = F.substring(F.col("d.text"), so_far["at"] + 1, span["start"] - so_far["at"])
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= so_far["at"], F.concat(so_far["kept"], F.array(gap, F.lit("[secret]"))))
                        .otherwise(so_far["kept"]).alias("kept"))

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["kept"], ""),
                        F.substring(F.col("d.text"), done["at"] + 1, F.length("d.text")))

    text = F.when(F.col("f.spans").isNull(), F.col("d.text")).otherwise(F.aggregate("f.spans", start, step, finish))
    joined = docs.alias("d").join(found.alias("f"), F.col("d.doc_id").eqNullSafe(F.col("f.doc_id"))
                                  & (here == F.col("f.text_hash")), "left")
    return joined.select(*[text.alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in each document: counts of the strong kinds, a digest of
    their spans, and all spans."""
    found = scan(tables.read(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, STRONG), F.sha2(as_text("base"), 256).alias("base_sha256"),
                        as_text("spans").alias("spans"))
