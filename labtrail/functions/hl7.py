"""Column expressions over HL7 v2 message text.

Every helper returns a ``Column`` built from Spark built-ins (``split``,
``filter``, ``array_sort``, ``split_part``, ``get``), so extraction stays in the
JVM. Array functions run outside whole-stage code generation; no Python runs
per row.

Conventions shared by all stage jobs:

* A message's *lines* are its text split at CR, LF or CRLF with empty pieces
  dropped.
* The segments of a tag are the lines that start with the tag text. They are
  ranked by sorting the whole lines as strings (code-point order), so the
  *first* segment is the least line, not the earliest one in the file
  (``OBX|10|`` sorts before ``OBX|1|``).
* Field ``n`` of a segment is its ``n + 1``-th ``|`` piece, because piece 0 is
  the tag; for ``MSH`` the field separator itself is field 1, so field ``n`` is
  piece ``n``. Component ``c`` is the ``c``-th ``^`` piece of a field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line terminators between segments: CR, LF or CRLF. Several in a row count as
# one, as empty lines are dropped.
LINE_BREAKS = r"[\r\n]+"

# Ordered result labels of the recovery logic; the first one found as a
# case-sensitive substring of a message's values is its result class.
RESULT_LABELS = ("Specimen unsatisfactory", "Notdetected", "Detected")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_lines(content: Column | str) -> Column:
    """Array of the non-empty lines of a message, in file order."""
    return F.filter(F.split(_col(content), LINE_BREAKS), lambda s: s != "")


def segments_with_tag(lines: Column | str, tag: str) -> Column:
    """Lines starting with ``tag`` (a prefix test), in file order."""
    return F.filter(_col(lines), lambda s: s.startswith(tag))


def sorted_segments(lines: Column | str, tag: str) -> Column:
    """Lines starting with ``tag``, sorted ascending as whole strings."""
    return F.array_sort(segments_with_tag(lines, tag))


def first_segment(lines: Column | str, tag: str) -> Column:
    """Least line starting with ``tag``; NULL when there is none.

    ``array_min`` gives the head of the sorted list without sorting it.
    """
    return F.array_min(segments_with_tag(lines, tag))


def piece_index(tag: str, field_no: int) -> int:
    """0-based ``|`` piece that holds field ``field_no`` of a ``tag`` segment."""
    return field_no - 1 if tag == "MSH" else field_no


def field(segment: Column | str, tag: str, field_no: int) -> Column:
    """Field text, NULL when the segment is NULL or ends before the field."""
    return F.get(F.split(_col(segment), r"\|"), piece_index(tag, field_no))


def field_or_empty(segment: Column | str, tag: str, field_no: int) -> Column:
    """Field text, ``''`` when the segment ends before the field."""
    return F.split_part(_col(segment), F.lit("|"), F.lit(piece_index(tag, field_no) + 1))


def component(field_text: Column, comp_no: int) -> Column:
    """Component ``comp_no`` (1-based) of a field; ``''`` when it is missing."""
    return F.split_part(field_text, F.lit("^"), F.lit(comp_no))


def piece_count(segment: Column | str) -> Column:
    """Number of ``|`` pieces of a segment, the tag included."""
    return F.size(F.split(_col(segment), r"\|"))


def position(segment: Column | str, tag: str, field_no: int, comp_no: int) -> Column:
    """``TAG-field.component`` of a segment: NULL when the segment is NULL or
    ends before the field, ``''`` when the component is missing."""
    return component(field(segment, tag, field_no), comp_no)


def observation_value(obx: Column) -> Column:
    """OBX-5.2 of one OBX line, ``''`` when missing."""
    return component(field_or_empty(obx, "OBX", 5), 2)


def observation_summary(sorted_obx: Column | str) -> Column:
    """Each OBX-5.2 in sorted order followed by ``|``; ``''`` without OBX."""
    folded = F.array_join(
        F.transform(_col(sorted_obx), lambda s: F.concat(observation_value(s), F.lit("|"))), ""
    )
    return F.coalesce(folded, F.lit(""))


def observation_time(sorted_obx_or_first: Column, already_first: bool = False) -> Column:
    """OBX-19.1 of the first OBX; ``''`` when absent or short."""
    first = sorted_obx_or_first if already_first else F.get(sorted_obx_or_first, 0)
    return F.coalesce(component(field_or_empty(first, "OBX", 19), 1), F.lit(""))


def result_class(values: Column | str, labels: Sequence[str] = RESULT_LABELS) -> Column:
    """First label found in ``values`` as a case-sensitive substring, else ``''``."""
    values = _col(values)
    expr = None
    for label in labels:
        cond = values.contains(label)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit("")
    return expr.otherwise(F.lit(""))


def day_text(observation_dt: Column | str) -> Column:
    """First 8 characters of an HL7 time text (its local day, offset ignored)."""
    return F.substring(_col(observation_dt), 1, 8)


def segment_tag(line: Column | str) -> Column:
    """Text before the first ``|`` (the whole line when it has none)."""
    return F.split_part(_col(line), F.lit("|"), F.lit(1))


def glob_to_regex(glob: str) -> str:
    """Anchored Java regex for a file-name glob where ``*`` is any run of
    characters and ``?`` one character; everything else is literal."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append("\\Q" + ch + "\\E" if not ch.isalnum() else ch)
    return "^" + "".join(out) + "$"


def file_name(path: Column | str) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(_col(path), "/", -1)
