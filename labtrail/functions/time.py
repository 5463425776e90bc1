"""Time expressions: HL7 timestamps, day texts and load stamps.

HL7 v2 times are ``yyyyMMdd[HHmm[ss[.f]]]`` with an optional ``+hhmm`` or
``-hhmm`` UTC offset. They are turned into instants with ``try_cast``
on an ISO text that always carries an offset (``+0000`` when the text had none),
so the result does not depend on the session time zone and malformed or
impossible values become NULL instead of failing the job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date digits, optional hour-minute, optional seconds with fraction, offset.
_HL7_TS_OPTIONAL_TIME = r"^\d{8}(?:\d{4}(?:\d{2}(?:\.\d+)?)?)?(?:[+-]\d{4})?$"
# The same, with hour and minute required (message send times).
_HL7_TS_MINUTES = r"^\d{12}(?:\d{2}(?:\.\d+)?)?(?:[+-]\d{4})?$"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _hl7_instant(text: Column, pattern: str) -> Column:
    # Texts of another form become '', which is no time. Without conditions, Spark
    # computes the parts that occur more than once only once.
    known = F.regexp_extract(text, pattern, 0)
    local = F.substring_index(F.substring_index(known, "+", 1), "-", 1)
    digits = F.rpad(F.substring(local, 1, 14), 14, "0")
    offset = F.substring(F.concat(F.substring(known, F.length(local) + 1, F.lit(5)), F.lit("+0000")), 1, 5)
    iso = F.concat(
        F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 2), F.lit("-"), F.substring(digits, 7, 2),
        F.lit("T"), F.substring(digits, 9, 2), F.lit(":"), F.substring(digits, 11, 2), F.lit(":"),
        F.substring(digits, 13, 2), F.substring(local, 15, 7), offset)
    return iso.try_cast("timestamp")


def hl7_instant(text: Column | str) -> Column:
    """``yyyyMMdd[HHmm[ss[.f]]][+-hhmm]`` as a timestamp; UTC when no offset."""
    return _hl7_instant(_col(text), _HL7_TS_OPTIONAL_TIME)


def hl7_instant_minutes(text: Column | str) -> Column:
    """``yyyyMMddHHmm[ss[.f]][+-hhmm]`` as a timestamp; UTC when no offset."""
    return _hl7_instant(_col(text), _HL7_TS_MINUTES)


def valid_day(text: Column | str) -> Column:
    """DATE of an 8-digit ``yyyyMMdd`` text naming a real calendar day, else NULL."""
    text = _col(text)
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def day_number(text: Column | str) -> Column:
    """An 8-digit day text as a number, for joins by ranges of day texts.

    Any other text gets a number too, such that a text that sorts before another
    never has the greater number."""
    text = _col(text)
    digits = F.regexp_extract(text, "^[0-9]{0,8}", 0)
    after = F.substring(text, F.length(digits) + 1, F.lit(1))
    return F.rpad(digits, F.lit(8), F.when(after > "9", "9").otherwise("0")).cast("bigint")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in hours, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


STAMP_FORMAT = "%Y-%m-%d-%H:%M:%S"


def load_stamp_text(at: _dt.datetime | str | None = None) -> str:
    """One load time as ``yyyy-MM-dd-HH:mm:ss``.

    The stamp is taken once on the driver when the job is defined, so every row
    of a load carries the same text, also when Spark computes the result more
    than once. A caller may pass a datetime (or an already formatted text) to
    make the output reproducible.
    """
    if isinstance(at, str):
        return at
    if at is None:
        at = _dt.datetime.now()
    return at.strftime(STAMP_FORMAT)
