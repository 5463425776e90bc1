"""HL7 extraction jobs over a table of messages.

Every job takes a DataFrame with ``message_id`` and ``message_content`` (plus
any columns named in ``keep``, which pass through unchanged) and returns a
DataFrame. They are narrow: no job here shuffles, so they run in the same
stage as the scan and scale with the number of input files. Each message is
split into lines once per job (``_lines``). A filter on an extracted field is
pushed below and parses again, so jobs that filter store the fields first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtrail.functions import hl7 as h
from labtrail.functions.time import load_stamp_text

KEEP = ("message_id",)

# Default positions of hl7_select_fields: output name -> (tag, field, component).
DEFAULT_FIELDS = {
    "sending_facility": ("MSH", 4, 1),
    "control_id": ("MSH", 10, 1),
    "version": ("MSH", 12, 1),
    "record_number": ("PID", 3, 1),
    "specimen_type": ("SPM", 4, 2),
}


def _keep(keep: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in keep]


def with_lines(msgs: DataFrame, content: str = "message_content") -> DataFrame:
    """Adds ``_lines``: the message's non-empty lines in file order."""
    return msgs.withColumn("_lines", h.message_lines(content))


def hl7_segments(msgs: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """One row per non-empty line: ``pos`` (0-based, file order), ``tag`` and
    ``segment``. Empty files give no rows."""
    exploded = msgs.select(*_keep(keep), F.posexplode(h.message_lines("message_content")).alias("pos", "segment"))
    return exploded.select(*_keep(keep), F.col("pos").cast("int").alias("pos"),
                           h.segment_tag("segment").alias("tag"), "segment")


def hl7_segments_by_tag(msgs: DataFrame, tag: str = "OBX", keep: Sequence[str] = KEEP) -> DataFrame:
    """One row per segment of ``tag``: ``rank`` in sorted text order, ``segment``."""
    lines = h.message_lines("message_content")
    exploded = msgs.select(*_keep(keep), F.posexplode(h.sorted_segments(lines, tag)).alias("rank", "segment"))
    return exploded.select(*_keep(keep), F.col("rank").cast("int").alias("rank"), "segment")


def hl7_nth_segment(msgs: DataFrame, tag: str = "OBX", n: int = 0, keep: Sequence[str] = KEEP) -> DataFrame:
    """Per message, the 0-based ``n``-th segment of ``tag`` in sorted text order;
    NULL when there are ``n`` or fewer."""
    lines = h.message_lines("message_content")
    return msgs.select(*_keep(keep), F.get(h.sorted_segments(lines, tag), n).alias("segment"))


def hl7_select_fields(msgs: DataFrame, fields: Mapping[str, tuple[str, int, int]] = DEFAULT_FIELDS,
                      keep: Sequence[str] = KEEP) -> DataFrame:
    """Project ``{name: (tag, field, component)}`` from the first segment of
    each tag: NULL without such a segment, ``''`` when the field or component
    is missing. Each tag's first segment is found once."""
    tags = sorted({t for t, _, _ in fields.values()})
    firsts = with_lines(msgs).select(
        *_keep(keep), *[h.first_segment("_lines", t).alias(f"_first_{t}") for t in tags])
    cols = []
    for name, (tag, fno, cno) in fields.items():
        seg = F.col(f"_first_{tag}")
        cols.append(F.when(seg.isNotNull(), F.coalesce(h.position(seg, tag, fno, cno), F.lit("")))
                    .alias(name))
    return firsts.select(*_keep(keep), *cols)


def _pid_columns(pid: Column) -> list[Column]:
    return [h.position(pid, "PID", n, 1).alias(f"pid_{n}") for n in (1, 2, 3)]


def hl7_patient_identifiers(msgs: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """``pid_1, pid_2, pid_3``: PID-1.1, PID-2.1 and PID-3.1 of the first PID.
    NULL without PID or when the field is missing; repetitions (``~``) are not
    split."""
    firsts = with_lines(msgs).select(*_keep(keep), h.first_segment("_lines", "PID").alias("_pid"))
    return firsts.select(*_keep(keep), *_pid_columns(F.col("_pid")))


def patient_key(pid: Column) -> Column:
    """PID-1.1, PID-2.1 and PID-3.1 concatenated with no separator; NULL when
    the PID is absent or has fewer than four pieces."""
    return F.concat(*[h.position(pid, "PID", n, 1) for n in (1, 2, 3)])


def hl7_patient_key(msgs: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """``patient_id``: the three identifiers joined, NULL when any is NULL."""
    firsts = with_lines(msgs).select(*_keep(keep), h.first_segment("_lines", "PID").alias("_pid"))
    return firsts.select(*_keep(keep), patient_key(F.col("_pid")).alias("patient_id"))


def message_type(msh: Column) -> Column:
    """MSH-9.1, unvalidated; NULL when the MSH is absent or short."""
    return h.position(msh, "MSH", 9, 1)


def hl7_message_type(msgs: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """``message_type``: MSH-9.1 of the first MSH in sorted order."""
    return msgs.select(*_keep(keep),
                       message_type(h.first_segment(h.message_lines("message_content"), "MSH")).alias("message_type"))


def hl7_observation_time(msgs: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """``observation_dt``: OBX-19.1 of the first OBX in sorted order, ``''``
    when absent."""
    first = h.first_segment(h.message_lines("message_content"), "OBX")
    return msgs.select(*_keep(keep), h.observation_time(first, already_first=True).alias("observation_dt"))


def hl7_observation_day(msgs: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """``observation_dt`` and ``ob_dt_cleaned``, its first 8 characters."""
    times = hl7_observation_time(msgs, keep)
    return times.withColumn("ob_dt_cleaned", h.day_text("observation_dt"))


def hl7_observation_values(msgs: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """One row per OBX: ``rank`` in sorted order and ``value`` = OBX-5.2."""
    obx = h.sorted_segments(h.message_lines("message_content"), "OBX")
    exploded = msgs.select(*_keep(keep), F.posexplode(F.transform(obx, h.observation_value)).alias("rank", "value"))
    return exploded.select(*_keep(keep), F.col("rank").cast("int").alias("rank"), "value")


def hl7_observation_summary(msgs: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """``ob_values``: every OBX-5.2 in sorted order, each followed by ``|``."""
    obx = h.sorted_segments(h.message_lines("message_content"), "OBX")
    return msgs.select(*_keep(keep), h.observation_summary(obx).alias("ob_values"))


def hl7_result_class(msgs: DataFrame, labels: Sequence[str] = h.RESULT_LABELS,
                     keep: Sequence[str] = KEEP) -> DataFrame:
    """``ob_values`` and ``ob_value_noted``: the first of ``labels`` contained
    in it, else ``''``."""
    summary = hl7_observation_summary(msgs, keep)
    return summary.withColumn("ob_value_noted", h.result_class("ob_values", labels))


def hl7_diagnoses(msgs: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """``diagnosis_code`` DG1-3.1 and ``diagnosis_text`` DG1-3.2 of the first DG1.
    Both NULL without DG1 or field 3; the text is NULL when DG1-3 has one
    component only."""
    firsts = msgs.select(*_keep(keep),
                         h.field(h.first_segment(h.message_lines("message_content"), "DG1"), "DG1", 3).alias("_f3"))
    f3 = F.col("_f3")
    return firsts.select(
        *_keep(keep),
        h.component(f3, 1).alias("diagnosis_code"),
        F.when(F.size(F.split(f3, r"\^")) >= 2, h.component(f3, 2)).alias("diagnosis_text"),
    )


def ingest_stamp(df: DataFrame, at=None, name: str = "system_timestamp") -> DataFrame:
    """Adds one load-time text ``yyyy-MM-dd-HH:mm:ss`` to every row.

    The stamp is fixed when the plan is built (a literal), so it is the same
    on every row and in every recomputation.
    """
    return df.withColumn(name, F.lit(load_stamp_text(at)))


def typed_observations(msgs: DataFrame, keep: Sequence[str] = KEEP,
                       extra: Mapping[str, tuple[int, int]] | None = None) -> DataFrame:
    """One row per ``OBX|`` line with typed columns: set id, value type, code,
    code text, value text, number (NM values that are plain decimals), units,
    reference range, abnormal flag, status, and the observation (OBX-14.1) and
    analysis (OBX-19.1) instants. ``extra`` adds texts as ``{name: (field, component)}``."""
    from labtrail.functions.time import hl7_instant

    lines = msgs.select(*_keep(keep), F.posexplode(h.message_lines("message_content")).alias("pos", "_seg"))
    obx = lines.where(F.col("_seg").startswith("OBX|"))

    def f(n: int) -> Column:
        return h.field_or_empty("_seg", "OBX", n)

    typed = obx.select(
        *_keep(keep), F.col("pos").cast("int").alias("pos"),
        f(1).alias("set_id"), f(2).alias("value_type"),
        h.component(f(3), 1).alias("code"), h.component(f(3), 2).alias("code_text"),
        f(5).alias("value_text"), h.component(f(6), 1).alias("units"),
        f(7).alias("reference_range"), f(8).alias("abnormal_flag"), f(11).alias("status"),
        h.component(f(14), 1).alias("_observed"), h.component(f(19), 1).alias("_analysed"),
        *[h.component(f(n), c).alias(name) for name, (n, c) in (extra or {}).items()],
    )
    number = F.when((F.col("value_type") == "NM") & F.col("value_text").rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"),
                    F.col("value_text").cast("double"))
    return typed.select(
        *_keep(keep), "pos", "set_id", "value_type", "code", "code_text", "value_text",
        number.alias("value_number"), "units", "reference_range", "abnormal_flag", "status",
        hl7_instant("_observed").alias("observed_at"), hl7_instant("_analysed").alias("analysed_at"), *(extra or {}),
    )


BATCH_TAGS = ("FHS", "BHS", "BTS", "FTS")


def split_batch_files(msgs: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """One row per message inside a file: ``message_index`` (0-based, file
    order) and ``message_content`` (its lines joined by CR).

    Batch envelope lines (FHS, BHS, BTS, FTS) are dropped; each MSH line starts
    a message that runs to the line before the next MSH; lines before the
    first MSH are dropped. The split is done on the line array of each row,
    so it needs no shuffle.
    """
    def is_envelope(s: Column) -> Column:
        cond = None
        for t in BATCH_TAGS:
            c = s.startswith(t)
            cond = c if cond is None else cond | c
        return cond

    body = msgs.select(*_keep(keep), F.filter(h.message_lines("message_content"),
                                              lambda s: ~is_envelope(s)).alias("_body"))
    starts = F.filter(F.transform("_body", lambda s, i: F.when(s.startswith("MSH"), i)), lambda i: i.isNotNull())
    with_starts = body.withColumn("_starts", starts)
    messages = F.transform(
        "_starts",
        lambda p, i: F.array_join(
            F.slice("_body", p + 1, F.coalesce(F.get(F.col("_starts"), i + 1), F.size("_body")) - p), "\r"),
    )
    exploded = with_starts.select(*_keep(keep), F.posexplode(messages).alias("message_index", "message_content"))
    return exploded.select(*_keep(keep), F.col("message_index").cast("int").alias("message_index"),
                           "message_content")
