"""HL7 extraction jobs over every delivered lab file.

Each job takes ``(spark, tables_dir)`` and reads ``lab_messages``; output rows
are keyed by ``message_id`` (the file path) and ``arrived_at``. The jobs are
narrow: one pass over the table, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.operators import hl7 as ops
from labtrail.plans.sql_common import LAB_PARSE_CTE, with_ctes
from labtrail.sources import landing

KEEP = ("message_id", "arrived_at")


def lab_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered lab file as ``message_id, arrived_at, message_content``."""
    lab = landing.lab_messages(spark, tables_dir)
    return lab.select(F.col("file_path").alias("message_id"), "arrived_at", "message_content")


def hl7_file_scan(spark: SparkSession, tables_dir: str, glob: str = landing.COVID_GLOB) -> DataFrame:
    """Files whose name matches ``glob``, content byte for byte."""
    lab = landing.lab_messages(spark, tables_dir)
    return landing.hl7_landed_files(lab, glob)


HL7_FILE_SCAN_SQL = r"""
SELECT file_path AS message_id, message_content FROM lab_messages
WHERE regexp_full_match(string_split(file_path, '/')[-1], '.*Covid.*\.txt')
"""


def hl7_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-empty line of every file, with position and tag."""
    return ops.hl7_segments(lab_files(spark, tables_dir), KEEP)


HL7_SEGMENTS_SQL = with_ctes(LAB_PARSE_CTE) + """
SELECT message_id, arrived_at, pos, split_part(segment, '|', 1) AS tag, segment FROM (
  SELECT file_path AS message_id, arrived_at, CAST(generate_subscripts(lines, 1) - 1 AS INTEGER) AS pos,
         unnest(lines) AS segment
  FROM lab_lines)
"""


def hl7_segments_by_tag(spark: SparkSession, tables_dir: str, tag: str = "OBX") -> DataFrame:
    """All segments of ``tag`` per file, ranked in sorted text order."""
    return ops.hl7_segments_by_tag(lab_files(spark, tables_dir), tag, KEEP)


HL7_SEGMENTS_BY_TAG_SQL = with_ctes(LAB_PARSE_CTE) + """
SELECT file_path AS message_id, arrived_at, CAST(generate_subscripts(obx, 1) - 1 AS INTEGER) AS rank,
       unnest(obx) AS segment
FROM lab_heads
"""


def hl7_nth_segment(spark: SparkSession, tables_dir: str, tag: str = "OBX", n: int = 0) -> DataFrame:
    """The ``n``-th segment of ``tag`` in sorted text order, per file."""
    return ops.hl7_nth_segment(lab_files(spark, tables_dir), tag, n, KEEP)


HL7_NTH_SEGMENT_SQL = with_ctes(LAB_PARSE_CTE) + """
SELECT file_path AS message_id, arrived_at, obx[1] AS segment FROM lab_heads
"""


def hl7_select_fields(spark: SparkSession, tables_dir: str, fields=None) -> DataFrame:
    """Named HL7 positions from the first segment of their tag."""
    return ops.hl7_select_fields(lab_files(spark, tables_dir), fields or ops.DEFAULT_FIELDS, KEEP)


HL7_SELECT_FIELDS_SQL = with_ctes(LAB_PARSE_CTE) + """
SELECT file_path AS message_id, arrived_at,
  CASE WHEN msh IS NOT NULL THEN coalesce(split_part(string_split(msh, '|')[4], '^', 1), '') END AS sending_facility,
  CASE WHEN msh IS NOT NULL THEN coalesce(split_part(string_split(msh, '|')[10], '^', 1), '') END AS control_id,
  CASE WHEN msh IS NOT NULL THEN coalesce(split_part(string_split(msh, '|')[12], '^', 1), '') END AS version,
  CASE WHEN pid IS NOT NULL THEN coalesce(split_part(string_split(pid, '|')[4], '^', 1), '') END AS record_number,
  CASE WHEN spm IS NOT NULL THEN coalesce(split_part(string_split(spm, '|')[5], '^', 2), '') END AS specimen_type
FROM (SELECT *, list_min(list_filter(lines, lambda s: starts_with(s, 'SPM'))) AS spm FROM lab_heads)
"""


def hl7_patient_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PID-1.1, PID-2.1 and PID-3.1 of the first PID."""
    return ops.hl7_patient_identifiers(lab_files(spark, tables_dir), KEEP)


HL7_PATIENT_IDENTIFIERS_SQL = with_ctes(LAB_PARSE_CTE) + """
SELECT file_path AS message_id, arrived_at,
  split_part(string_split(pid, '|')[2], '^', 1) AS pid_1,
  split_part(string_split(pid, '|')[3], '^', 1) AS pid_2,
  split_part(string_split(pid, '|')[4], '^', 1) AS pid_3
FROM lab_heads
"""


def hl7_patient_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three identifiers joined without separator."""
    return ops.hl7_patient_key(lab_files(spark, tables_dir), KEEP)


HL7_PATIENT_KEY_SQL = with_ctes(LAB_PARSE_CTE) + """
SELECT file_path AS message_id, arrived_at, patient_id FROM lab_fields
"""


def hl7_message_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSH-9.1 of the first MSH."""
    return ops.hl7_message_type(lab_files(spark, tables_dir), KEEP)


HL7_MESSAGE_TYPE_SQL = with_ctes(LAB_PARSE_CTE) + """
SELECT file_path AS message_id, arrived_at, message_type FROM lab_fields
"""


def hl7_observation_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OBX-19.1 of the first OBX in sorted text order."""
    return ops.hl7_observation_time(lab_files(spark, tables_dir), KEEP)


HL7_OBSERVATION_TIME_SQL = with_ctes(LAB_PARSE_CTE) + """
SELECT file_path AS message_id, arrived_at, observation_dt FROM lab_fields
"""


def hl7_observation_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis time and its local day text ``yyyyMMdd``."""
    return ops.hl7_observation_day(lab_files(spark, tables_dir), KEEP)


HL7_OBSERVATION_DAY_SQL = with_ctes(LAB_PARSE_CTE) + """
SELECT file_path AS message_id, arrived_at, observation_dt, ob_dt_cleaned FROM lab_all
"""


def hl7_observation_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every OBX-5.2 value per file, ranked in sorted text order."""
    return ops.hl7_observation_values(lab_files(spark, tables_dir), KEEP)


HL7_OBSERVATION_VALUES_SQL = with_ctes(LAB_PARSE_CTE) + """
SELECT message_id, arrived_at, rank, split_part(split_part(segment, '|', 6), '^', 2) AS value FROM (
  SELECT file_path AS message_id, arrived_at, CAST(generate_subscripts(obx, 1) - 1 AS INTEGER) AS rank,
         unnest(obx) AS segment
  FROM lab_heads)
"""


def hl7_observation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``ob_values`` text: each value followed by a bar."""
    return ops.hl7_observation_summary(lab_files(spark, tables_dir), KEEP)


HL7_OBSERVATION_SUMMARY_SQL = with_ctes(LAB_PARSE_CTE) + """
SELECT file_path AS message_id, arrived_at, ob_values FROM lab_fields
"""


def hl7_result_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered, case-sensitive substring classification of ``ob_values``."""
    return ops.hl7_result_class(lab_files(spark, tables_dir), keep=KEEP)


HL7_RESULT_CLASS_SQL = with_ctes(LAB_PARSE_CTE) + """
SELECT file_path AS message_id, arrived_at, ob_values, ob_value_noted FROM lab_all
"""


def hl7_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DG1-3.1 and DG1-3.2 of the first DG1."""
    return ops.hl7_diagnoses(lab_files(spark, tables_dir), KEEP)


HL7_DIAGNOSES_SQL = with_ctes(LAB_PARSE_CTE) + """
SELECT message_id, arrived_at, split_part(f3, '^', 1) AS diagnosis_code,
       CASE WHEN len(string_split(f3, '^')) >= 2 THEN split_part(f3, '^', 2) END AS diagnosis_text
FROM (SELECT file_path AS message_id, arrived_at,
             string_split(list_min(list_filter(lines, lambda s: starts_with(s, 'DG1'))), '|')[4] AS f3
      FROM lab_lines)
"""


def ingest_stamp(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """Every lab file stamped with one load time text."""
    files = lab_files(spark, tables_dir).select(*KEEP)
    return ops.ingest_stamp(files, at)


def typed_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``OBX|`` lines as typed observations."""
    return ops.typed_observations(lab_files(spark, tables_dir), KEEP)


# yyyyMMdd[HHmm[ss[.f]]][+-hhmm] to an instant, UTC when no offset.
_TS = r"""try_strptime(regexp_extract({t}, '^(\d{{8}})', 1)
      || coalesce(nullif(regexp_extract({t}, '^\d{{8}}(\d{{4}})', 1), ''), '0000')
      || coalesce(nullif(regexp_extract({t}, '^\d{{12}}(\d{{2}})', 1), ''), '00')
      || '.' || rpad(substr(regexp_extract({t}, '^\d{{14}}\.(\d+)', 1), 1, 6), 6, '0')
      || coalesce(nullif(regexp_extract({t}, '([+-]\d{{4}})$', 1), ''), '+0000'), '%Y%m%d%H%M%S.%f%z')"""
_TS_OK = r"regexp_full_match({t}, '(\d{{8}})(?:(\d{{4}})(?:(\d{{2}})(?:\.(\d+))?)?)?([+-]\d{{4}})?')"


def hl7_instant_sql(t: str) -> str:
    """DuckDB expression turning an HL7 time text into an instant."""
    return f"CASE WHEN {_TS_OK.format(t=t)} THEN {_TS.format(t=t)} END"


TYPED_OBSERVATIONS_SQL = with_ctes(LAB_PARSE_CTE) + f"""
, obx_lines AS (
  SELECT message_id, arrived_at, pos, segment FROM (
    SELECT file_path AS message_id, arrived_at, CAST(generate_subscripts(lines, 1) - 1 AS INTEGER) AS pos,
           unnest(lines) AS segment FROM lab_lines)
  WHERE starts_with(segment, 'OBX|')
), obx_fields AS (
  SELECT message_id, arrived_at, pos,
    split_part(segment, '|', 2) AS set_id, split_part(segment, '|', 3) AS value_type,
    split_part(split_part(segment, '|', 4), '^', 1) AS code, split_part(split_part(segment, '|', 4), '^', 2) AS code_text,
    split_part(segment, '|', 6) AS value_text, split_part(split_part(segment, '|', 7), '^', 1) AS units,
    split_part(segment, '|', 8) AS reference_range, split_part(segment, '|', 9) AS abnormal_flag,
    split_part(segment, '|', 12) AS status,
    split_part(split_part(segment, '|', 15), '^', 1) AS observed, split_part(split_part(segment, '|', 20), '^', 1) AS analysed
  FROM obx_lines
)
SELECT message_id, arrived_at, pos, set_id, value_type, code, code_text, value_text,
  CASE WHEN value_type = 'NM' AND regexp_full_match(value_text, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(value_text AS DOUBLE) END AS value_number,
  units, reference_range, abnormal_flag, status,
  {hl7_instant_sql('observed')} AS observed_at,
  {hl7_instant_sql('analysed')} AS analysed_at
FROM obx_fields
"""


def split_batch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files carrying several messages (batch envelopes) split into one row per
    message."""
    files = lab_files(spark, tables_dir)
    out = ops.split_batch_files(files, KEEP)
    return out.withColumnRenamed("message_id", "file_path")


SPLIT_BATCH_FILES_SQL = with_ctes(LAB_PARSE_CTE) + r"""
, bodies AS (
  SELECT file_path, arrived_at,
         list_filter(lines, lambda s: NOT (starts_with(s, 'FHS') OR starts_with(s, 'BHS')
                                           OR starts_with(s, 'BTS') OR starts_with(s, 'FTS'))) AS body
  FROM lab_lines
), starts AS (
  SELECT *, list_filter(range(1, len(body) + 1), lambda i: starts_with(body[i], 'MSH')) AS st FROM bodies
)
SELECT file_path, arrived_at, CAST(k - 1 AS INTEGER) AS message_index,
       array_to_string(body[st[k]:coalesce(st[k + 1] - 1, len(body))], chr(13)) AS message_content
FROM starts, LATERAL (SELECT unnest(range(1, len(st) + 1)) AS k)
"""
