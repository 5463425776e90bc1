"""Feed-quality jobs: deliveries, senders, segments, codes and typed values.

Each job takes ``(spark, tables_dir)``. All are one scan plus aggregations;
aggregations combine map-side before the shuffle, so a file delivered many
times or a sender with a third of the volume costs one row per task, and large
text only travels where the result needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.functions import hl7 as h
from labtrail.functions.time import hl7_instant_minutes, hours_between, utc_date
from labtrail.operators import hl7 as ops
from labtrail.operators.hl7 import patient_key
from labtrail.plans.hl7_jobs import hl7_instant_sql, lab_files, typed_observations
from labtrail.plans.sql_common import LAB_PARSE_CTE, with_ctes
from labtrail.sources import landing, stage


def latest_message_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered version of each lab file, with delivery counts."""
    lab = landing.lab_messages(spark, tables_dir)
    return lab.groupBy("file_path").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.max_by("message_content", "arrived_at").alias("message_content"),
        F.count(F.lit(1)).alias("deliveries"),
        F.size(F.collect_set("arrived_at")).cast("long").alias("versions"),
    )


LATEST_MESSAGE_VERSIONS_SQL = """
SELECT file_path, max(arrived_at) AS arrived_at, arg_max(message_content, arrived_at) AS message_content,
       count(*) AS deliveries, count(DISTINCT arrived_at) AS versions
FROM lab_messages GROUP BY file_path
"""


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once, and whether their content changed.
    Contents are compared by their SHA-256, so no text leaves the scan."""
    lab = landing.lab_messages(spark, tables_dir).select(
        F.lit("lab_messages").alias("source"), "file_path", "arrived_at", F.sha2("message_content", 256).alias("content"))
    rx = landing.rx_documents(spark, tables_dir).select(
        F.lit("rx_documents").alias("source"), "file_path", "arrived_at", F.sha2("json_text", 256).alias("content"))
    agg = lab.unionByName(rx).groupBy("source", "file_path").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        (F.min("content") != F.max("content")).alias("content_changed"))
    return agg.where(F.col("deliveries") >= 2)


DUPLICATE_DELIVERIES_SQL = """
SELECT source, file_path, count(*) AS deliveries, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       count(DISTINCT content) > 1 AS content_changed
FROM (SELECT 'lab_messages' AS source, file_path, arrived_at, message_content AS content FROM lab_messages
      UNION ALL SELECT 'rx_documents', file_path, arrived_at, json_text FROM rx_documents)
GROUP BY source, file_path HAVING count(*) >= 2
"""

_MSH_FIELDS = {"sending_facility": ("MSH", 4, 1), "message_type": ("MSH", 9, 1), "version": ("MSH", 12, 1),
               "sent_text": ("MSH", 7, 1), "control_id": ("MSH", 10, 1)}


def msh_fields(spark: SparkSession, tables_dir: str, keep=("message_id", "arrived_at")) -> DataFrame:
    """Sender, type, version, send time text and control id of the first MSH
    of every delivered lab file (NULL when the MSH is absent or short), stored
    so that filters of a report do not parse messages again."""
    files = lab_files(spark, tables_dir)
    lines = files.select(*keep, h.first_segment(h.message_lines("message_content"), "MSH").alias("_msh"))
    parsed = lines.select(*keep, *[h.position("_msh", t, f, c).alias(n) for n, (t, f, c) in _MSH_FIELDS.items()])
    return stage.stage_and_reload(parsed, f"{stage.new_work_dir(spark, 'report')}/headers")


def message_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab files per sending facility, message type and HL7 version."""
    return msh_fields(spark, tables_dir).groupBy("sending_facility", "message_type", "version").agg(
        F.count(F.lit(1)).alias("files"), F.countDistinct("message_id").alias("distinct_paths"))


MESSAGE_TYPE_COUNTS_SQL = with_ctes(LAB_PARSE_CTE) + """
SELECT split_part(string_split(msh, '|')[4], '^', 1) AS sending_facility, message_type,
       split_part(string_split(msh, '|')[12], '^', 1) AS version, count(*) AS files, count(DISTINCT file_path) AS distinct_paths
FROM lab_fields GROUP BY 1, 2, 3
"""

LATE_DELAY_HOURS = 48


def late_arrival_report(spark: SparkSession, tables_dir: str, delay_hours: float = LATE_DELAY_HOURS) -> DataFrame:
    """Lab files that landed more than ``delay_hours`` after they were sent (MSH-7)."""
    m = msh_fields(spark, tables_dir).select(
        F.col("message_id").alias("file_path"), "arrived_at", hl7_instant_minutes("sent_text").alias("sent_at"))
    lagged = m.where(F.col("sent_at").isNotNull()).withColumn("lag_hours", hours_between("arrived_at", "sent_at"))
    return lagged.where(F.col("lag_hours") > delay_hours)


_SENT_OK = r"regexp_full_match(s, '(\d{8})(\d{4})(?:(\d{2})(?:\.(\d+))?)?([+-]\d{4})?')"

LATE_ARRIVAL_REPORT_SQL = with_ctes(LAB_PARSE_CTE) + f"""
, sent AS (
  SELECT file_path, arrived_at, CASE WHEN {_SENT_OK} THEN {hl7_instant_sql('s')} END AS sent_at
  FROM (SELECT file_path, arrived_at, split_part(string_split(msh, '|')[7], '^', 1) AS s FROM lab_heads)
)
SELECT file_path, arrived_at, sent_at, (epoch_us(arrived_at) - epoch_us(sent_at)) / 3600000000.0 AS lag_hours
FROM sent WHERE sent_at IS NOT NULL AND (epoch_us(arrived_at) - epoch_us(sent_at)) / 3600000000.0 > 48
"""


def control_id_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control ids (MSH-10.1) shared by different lab files, with those files.

    Pairs are made distinct first, so the list is built only for ids used by
    two or more files; a message control id is meant to be unique per sender,
    so these lists are short."""
    pairs = (msh_fields(spark, tables_dir).where(F.col("control_id").isNotNull() & (F.col("control_id") != ""))
             .select("control_id", F.col("message_id").alias("file_path")).distinct())
    counted = pairs.groupBy("control_id").agg(F.count(F.lit(1)).alias("paths"))
    reused = pairs.join(counted.where(F.col("paths") >= 2), "control_id")
    return reused.groupBy("control_id", "paths").agg(F.sort_array(F.collect_list("file_path")).alias("path_list"))


CONTROL_ID_REUSE_SQL = with_ctes(LAB_PARSE_CTE) + """
SELECT control_id, count(DISTINCT file_path) AS paths, list_sort(list(DISTINCT file_path)) AS path_list
FROM (SELECT split_part(string_split(msh, '|')[10], '^', 1) AS control_id, file_path FROM lab_heads)
WHERE control_id IS NOT NULL AND control_id <> ''
GROUP BY control_id HAVING count(DISTINCT file_path) >= 2
"""


def segment_tag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment tag: segments, files carrying it and the longest line."""
    segs = ops.hl7_segments(lab_files(spark, tables_dir))
    return segs.groupBy("tag").agg(F.count(F.lit(1)).alias("segments"), F.countDistinct("message_id").alias("files"),
                                   F.max(F.length("segment")).alias("max_length"))


SEGMENT_TAG_PROFILE_SQL = with_ctes(LAB_PARSE_CTE) + """
SELECT split_part(segment, '|', 1) AS tag, count(*) AS segments, count(DISTINCT file_path) AS files,
       CAST(max(length(segment)) AS INTEGER) AS max_length
FROM (SELECT file_path, unnest(lines) AS segment FROM lab_lines) GROUP BY 1
"""


def patient_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab patient keys used for more than one (family name, birth date)."""
    files = lab_files(spark, tables_dir)
    pid = files.select("message_id", h.first_segment(h.message_lines("message_content"), "PID").alias("_pid"))
    people = pid.select(patient_key(F.col("_pid")).alias("patient_id"),
                        h.component(h.field_or_empty("_pid", "PID", 5), 1).alias("family"),
                        h.component(h.field_or_empty("_pid", "PID", 7), 1).alias("birth"))
    people = stage.stage_and_reload(people, f"{stage.new_work_dir(spark, 'report')}/people")
    agg = people.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.countDistinct("family", "birth").alias("people"), F.count(F.lit(1)).alias("files"))
    return agg.where(F.col("people") >= 2)


PATIENT_KEY_COLLISIONS_SQL = with_ctes(LAB_PARSE_CTE) + """
SELECT patient_id, count(DISTINCT (family, birth)) AS people, count(*) AS files FROM (
  SELECT patient_id, split_part(split_part(pid, '|', 6), '^', 1) AS family,
         split_part(split_part(pid, '|', 8), '^', 1) AS birth
  FROM lab_fields WHERE patient_id IS NOT NULL)
GROUP BY patient_id HAVING count(DISTINCT (family, birth)) >= 2
"""


def coded_result_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every coded (``CWE``) OBX-5.2 wording with the file it came from."""
    segs = ops.hl7_segments(lab_files(spark, tables_dir)).where(F.col("segment").startswith("OBX|"))
    coded = segs.where(h.field_or_empty("segment", "OBX", 2) == "CWE")
    return coded.select("message_id", h.observation_value(F.col("segment")).alias("value"))


def result_text_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coded result wording with its curated label (NULL when unmapped).
    Wordings are counted first; the curated table joins the per-wording rows."""
    counts = coded_result_values(spark, tables_dir).groupBy("value").agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct("message_id").alias("files"))
    labels = landing.result_labels(spark, tables_dir).select(F.col("result_text").alias("value"), "label")
    return counts.join(labels, "value", "left").select("value", "label", "occurrences", "files")


RESULT_TEXT_NORMALIZATION_SQL = with_ctes(LAB_PARSE_CTE) + """
, v AS (
  SELECT file_path, split_part(split_part(segment, '|', 6), '^', 2) AS value
  FROM (SELECT file_path, unnest(lines) AS segment FROM lab_lines)
  WHERE starts_with(segment, 'OBX|') AND split_part(segment, '|', 3) = 'CWE'
)
SELECT v.value, l.label, count(*) AS occurrences, count(DISTINCT v.file_path) AS files
FROM v LEFT JOIN result_labels l ON l.result_text = v.value GROUP BY v.value, l.label
"""

_RANGE = r"^([+-]?[0-9]+(?:\.[0-9]+)?)-([+-]?[0-9]+(?:\.[0-9]+)?)$"


def abnormal_numeric_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric observations outside their own ``low-high`` reference range."""
    obs = typed_observations(spark, tables_dir).where(F.col("value_number").isNotNull()
                                                      & F.col("reference_range").rlike(_RANGE))
    ranged = obs.withColumns({
        "low": F.regexp_extract("reference_range", _RANGE, 1).cast("double"),
        "high": F.regexp_extract("reference_range", _RANGE, 2).cast("double"),
    }).where(F.col("low") <= F.col("high"))
    direction = F.when(F.col("value_number") < F.col("low"), F.lit("L")).when(
        F.col("value_number") > F.col("high"), F.lit("H"))
    return (ranged.withColumn("direction", direction).where(F.col("direction").isNotNull())
            .select("message_id", "arrived_at", "pos", "code", "value_number", "low", "high", "direction",
                    "abnormal_flag"))


def ct_value_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, min, max and sample standard deviation of cycle-threshold
    values per observation code."""
    obs = typed_observations(spark, tables_dir).where((F.col("units") == "{Ct}") & F.col("value_number").isNotNull())
    return obs.groupBy("code").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value_number").alias("mean"), F.min("value_number").alias("min"),
        F.max("value_number").alias("max"), F.stddev_samp("value_number").alias("stddev"))


def result_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations per value type and result status."""
    return typed_observations(spark, tables_dir).groupBy("value_type", "status").agg(
        F.count(F.lit(1)).alias("observations"), F.countDistinct("message_id").alias("files"))


# An observation line whose status, field 11, is C.
CORRECTED_LINE = r"^OBX\|(?:[^|]*\|){10}C(?:\||\z)"


def corrected_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files re-sent with corrected (status ``C``) observations: the result class
    of the first and of the latest delivery."""
    # Each delivery is reduced to its class at the scan; no text is shuffled. The steps
    # are columns of their own, so that Spark parses a message once.
    sorted_obx = landing.lab_messages(spark, tables_dir).select(
        "file_path", "arrived_at", h.sorted_segments(h.message_lines("message_content"), "OBX").alias("_obx"))
    values = sorted_obx.select(
        "file_path", "arrived_at", h.observation_summary("_obx").alias("_values"),
        F.exists("_obx", lambda s: s.rlike(CORRECTED_LINE)).alias("_corrected"))
    lab = values.select("file_path", "arrived_at", F.struct(
        h.result_class("_values").alias("noted"), F.col("_corrected").alias("corrected")).alias("_found"))
    ends = lab.groupBy("file_path").agg(
        F.min("arrived_at").alias("first_arrived_at"), F.max("arrived_at").alias("corrected_arrived_at"),
        F.min_by("_found", "arrived_at").alias("_first"), F.max_by("_found", "arrived_at").alias("_last"))
    kept = (ends.where((F.col("corrected_arrived_at") > F.col("first_arrived_at")) & F.col("_last.corrected"))
            .select("file_path", "first_arrived_at", "corrected_arrived_at", F.col("_first.noted").alias("first_value_noted"),
                    F.col("_last.noted").alias("corrected_value_noted")))
    return kept.withColumn("changed", F.col("first_value_noted") != F.col("corrected_value_noted"))


def diagnosis_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every DG1 segment with a field 3, counted per (code, text) with files
    and distinct patients."""
    files = lab_files(spark, tables_dir)
    lined = files.select("message_id", h.message_lines("message_content").alias("_lines"))
    keyed = lined.select("message_id", patient_key(h.first_segment("_lines", "PID")).alias("patient_id"),
                         F.explode(F.filter("_lines", lambda s: s.startswith("DG1|"))).alias("_dg1"))
    with_f3 = keyed.where(h.piece_count("_dg1") >= 4)
    f3 = h.field_or_empty("_dg1", "DG1", 3)
    return with_f3.groupBy(h.component(f3, 1).alias("code"), h.component(f3, 2).alias("text")).agg(
        F.count(F.lit(1)).alias("segments"), F.countDistinct("message_id").alias("files"),
        F.countDistinct("patient_id").alias("patients"))


DIAGNOSIS_CODE_COUNTS_SQL = with_ctes(LAB_PARSE_CTE) + """
SELECT split_part(split_part(dg1, '|', 4), '^', 1) AS code, split_part(split_part(dg1, '|', 4), '^', 2) AS text,
       count(*) AS segments, count(DISTINCT file_path) AS files, count(DISTINCT patient_id) AS patients
FROM (SELECT file_path, patient_id, unnest(list_filter(lines, lambda s: starts_with(s, 'DG1|'))) AS dg1 FROM lab_fields)
WHERE len(string_split(dg1, '|')) >= 4
GROUP BY 1, 2
"""


def facility_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and late files per sending facility and UTC arrival day."""
    files = lab_files(spark, tables_dir)
    lined = files.select("arrived_at", F.octet_length("message_content").alias("_bytes"),
                         h.first_segment(h.message_lines("message_content"), "MSH").alias("_msh"))
    rows = lined.select(h.position("_msh", "MSH", 4, 1).alias("sending_facility"),
                        utc_date("arrived_at").alias("arrival_day"), "_bytes",
                        utc_date(hl7_instant_minutes(h.position("_msh", "MSH", 7, 1))).alias("_sent_day"))
    late = F.datediff("arrival_day", "_sent_day") > 1
    return rows.groupBy("sending_facility", "arrival_day").agg(
        F.count(F.lit(1)).alias("files"), F.sum("_bytes").cast("long").alias("bytes"),
        F.count(F.when(late, 1)).alias("late_files"))


FACILITY_DAILY_VOLUME_SQL = with_ctes(LAB_PARSE_CTE) + f"""
, f AS (
  SELECT split_part(string_split(msh, '|')[4], '^', 1) AS sending_facility,
         CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrival_day, octet_length(encode(message_content)) AS b,
         CAST(CASE WHEN {_SENT_OK} THEN {hl7_instant_sql('s')} END AT TIME ZONE 'UTC' AS DATE) AS sent_day
  FROM (SELECT *, split_part(string_split(msh, '|')[7], '^', 1) AS s FROM lab_heads)
)
SELECT sending_facility, arrival_day, count(*) AS files, CAST(sum(b) AS BIGINT) AS bytes,
       count(CASE WHEN date_diff('day', sent_day, arrival_day) > 1 THEN 1 END) AS late_files
FROM f GROUP BY 1, 2
"""


def _typed_sql() -> str:
    from labtrail.plans.hl7_jobs import TYPED_OBSERVATIONS_SQL
    return TYPED_OBSERVATIONS_SQL


ABNORMAL_NUMERIC_RESULTS_SQL = f"""
WITH typed AS ({_typed_sql()}),
r AS (
  SELECT *, TRY_CAST(regexp_extract(reference_range, '{_RANGE}', 1) AS DOUBLE) AS low,
            TRY_CAST(regexp_extract(reference_range, '{_RANGE}', 2) AS DOUBLE) AS high
  FROM typed WHERE value_number IS NOT NULL AND regexp_matches(reference_range, '{_RANGE}')
)
SELECT message_id, arrived_at, pos, code, value_number, low, high,
       CASE WHEN value_number < low THEN 'L' ELSE 'H' END AS direction, abnormal_flag
FROM r WHERE low <= high AND (value_number < low OR value_number > high)
"""

CT_VALUE_STATS_SQL = f"""
WITH typed AS ({_typed_sql()})
SELECT code, count(*) AS n, avg(value_number) AS mean, min(value_number) AS min, max(value_number) AS max,
       stddev_samp(value_number) AS stddev
FROM typed WHERE units = '{{Ct}}' AND value_number IS NOT NULL GROUP BY code
"""

RESULT_STATUS_COUNTS_SQL = f"""
WITH typed AS ({_typed_sql()})
SELECT value_type, status, count(*) AS observations, count(DISTINCT message_id) AS files
FROM typed GROUP BY value_type, status
"""

CORRECTED_RESULTS_SQL = with_ctes(LAB_PARSE_CTE) + """
, ends AS (
  SELECT file_path, min(arrived_at) AS first_arrived_at, max(arrived_at) AS corrected_arrived_at,
         arg_min(ob_value_noted, arrived_at) AS first_value_noted, arg_max(ob_value_noted, arrived_at) AS corrected_value_noted,
         arg_max(lines, arrived_at) AS last_lines
  FROM lab_all GROUP BY file_path
)
SELECT file_path, first_arrived_at, corrected_arrived_at, first_value_noted, corrected_value_noted,
       first_value_noted <> corrected_value_noted AS changed
FROM ends
WHERE corrected_arrived_at > first_arrived_at
  AND list_bool_or(list_transform(last_lines, lambda s: starts_with(s, 'OBX|') AND split_part(s, '|', 12) = 'C'))
"""
