"""Result reports: daily and monthly counts, positivity, cubes and estimates.

Each job takes ``(spark, tables_dir)`` and reads the viral-panel ``lab_obs``
(or every lab file where stated). Reports are grouped aggregations; their
outputs are bounded by calendar days, facilities and result classes, so the
few windows over report rows (moving ratios) run on small inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtrail.functions.time import hl7_instant_minutes, hours_between, valid_day
from labtrail.operators.cohort import DETECTED, NOT_DETECTED
from labtrail.plans import pipelines
from labtrail.plans.hl7_jobs import hl7_instant_sql
from labtrail.plans.quality_jobs import msh_fields
from labtrail.plans.sql_common import LAB_OBS_CTE, LAB_PARSE_CTE, with_ctes
from labtrail.sources import landing, stage


def lab_obs_with_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lab_obs`` with ``sending_facility`` (MSH-4.1 of the first MSH), stored
    in narrow form so that filters of a report do not parse messages again."""
    lab = landing.lab_messages(spark, tables_dir)
    parsed = pipelines.lab_obs_from_files(lab, msh_fields={"sending_facility": 4}).drop("message_content", "ob_values")
    return stage.stage_and_reload(parsed, f"{stage.new_work_dir(spark, 'report')}/lab_obs")


def daily_result_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results per analysis day and class, with distinct patients."""
    lab_obs = lab_obs_with_facility(spark, tables_dir)
    return lab_obs.groupBy("ob_dt_cleaned", "ob_value_noted").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("patient_id").alias("patients"))


DAILY_RESULT_COUNTS_SQL = with_ctes(LAB_OBS_CTE) + """
SELECT ob_dt_cleaned, ob_value_noted, count(*) AS messages, count(DISTINCT patient_id) AS patients
FROM lab_obs GROUP BY 1, 2
"""


def facility_positivity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of Detected among Detected or Notdetected, per facility."""
    lab_obs = lab_obs_with_facility(spark, tables_dir)
    tested = lab_obs.where(F.col("ob_value_noted").isin(DETECTED, NOT_DETECTED) & (F.length("ob_dt_cleaned") == 8))
    agg = tested.groupBy("sending_facility", F.substring("ob_dt_cleaned", 1, 6).alias("month")).agg(
        F.count(F.lit(1)).alias("tests"), F.count(F.when(F.col("ob_value_noted") == DETECTED, 1)).alias("positives"))
    return agg.withColumn("positivity", F.col("positives") / F.col("tests"))


FACILITY_POSITIVITY_BY_MONTH_SQL = with_ctes(LAB_OBS_CTE) + """
SELECT split_part(string_split(msh, '|')[4], '^', 1) AS sending_facility, substr(ob_dt_cleaned, 1, 6) AS month,
       count(*) AS tests, count(CASE WHEN ob_value_noted = 'Detected' THEN 1 END) AS positives,
       count(CASE WHEN ob_value_noted = 'Detected' THEN 1 END) / count(*) AS positivity
FROM lab_obs WHERE ob_value_noted IN ('Detected', 'Notdetected') AND length(ob_dt_cleaned) = 8
GROUP BY 1, 2
"""


def result_rollup_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result counts over every subset of (facility, month, class), with
    ``level`` = 4 * facility dropped + 2 * month dropped + class dropped."""
    lab_obs = lab_obs_with_facility(spark, tables_dir).withColumn("month", F.substring("ob_dt_cleaned", 1, 6))
    return lab_obs.cube("sending_facility", "month", "ob_value_noted").agg(
        F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias("messages"))


RESULT_ROLLUP_CUBE_SQL = with_ctes(LAB_OBS_CTE) + """
SELECT split_part(string_split(msh, '|')[4], '^', 1) AS sending_facility, substr(ob_dt_cleaned, 1, 6) AS month,
       ob_value_noted, CAST(grouping(sending_facility, month, ob_value_noted) AS INTEGER) AS level, count(*) AS messages
FROM lab_obs GROUP BY CUBE (sending_facility, month, ob_value_noted)
"""


def weekly_positivity_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly positivity and its four-week moving ratio (weeks start Monday)."""
    lab_obs = lab_obs_with_facility(spark, tables_dir)
    rows = lab_obs.where(F.col("ob_value_noted").isin(DETECTED, NOT_DETECTED)).select(
        "ob_value_noted", valid_day("ob_dt_cleaned").alias("_d")).where(F.col("_d").isNotNull())
    weekly = rows.groupBy(F.date_trunc("week", "_d").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("tests"), F.count(F.when(F.col("ob_value_noted") == DETECTED, 1)).alias("positives"))
    # One row per calendar week: a small, date-bounded table.
    w = Window.orderBy(F.unix_date("week_start")).rangeBetween(-21, 0)
    return weekly.select(
        "week_start", "tests", "positives", (F.col("positives") / F.col("tests")).alias("positivity"),
        (F.sum("positives").over(w) / F.sum("tests").over(w)).alias("positivity_4w"))


WEEKLY_POSITIVITY_MOVING_AVERAGE_SQL = with_ctes(LAB_OBS_CTE) + """
, d AS (
  SELECT ob_value_noted, CAST(try_strptime(ob_dt_cleaned, '%Y%m%d') AS DATE) AS day FROM lab_obs
  WHERE ob_value_noted IN ('Detected', 'Notdetected') AND regexp_full_match(ob_dt_cleaned, '[0-9]{8}')
), w AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS tests,
         count(CASE WHEN ob_value_noted = 'Detected' THEN 1 END) AS positives
  FROM d WHERE day IS NOT NULL GROUP BY 1
)
SELECT a.week_start, a.tests, a.positives, a.positives / a.tests AS positivity,
       (SELECT sum(b.positives) / sum(b.tests) FROM w b
        WHERE b.week_start BETWEEN a.week_start - INTERVAL 21 DAY AND a.week_start) AS positivity_4w
FROM w a
"""


def approx_distinct_patients_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate (1% relative standard error) of distinct patients
    per analysis day; sketches merge map-side, so no patient ids are shuffled."""
    lab_obs = lab_obs_with_facility(spark, tables_dir).where(F.col("patient_id").isNotNull())
    return lab_obs.groupBy("ob_dt_cleaned").agg(
        F.approx_count_distinct("patient_id", rsd=0.01).cast("double").alias("patients_estimate"))


APPROX_DISTINCT_PATIENTS_BY_DAY_SQL = with_ctes(LAB_OBS_CTE) + """
SELECT ob_dt_cleaned, CAST(count(DISTINCT patient_id) AS DOUBLE) AS patients_estimate
FROM lab_obs WHERE patient_id IS NOT NULL GROUP BY 1
"""

QUANTILE_ACCURACY = 10_000


def approx_arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of arrival lag per facility
    (relative rank error 1 / ``QUANTILE_ACCURACY``); the row count is exact."""
    m = msh_fields(spark, tables_dir).select(
        "sending_facility", "arrived_at", hl7_instant_minutes("sent_text").alias("sent_at"))
    lags = m.where(F.col("sent_at").isNotNull()).select("sending_facility",
                                                        hours_between("arrived_at", "sent_at").alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = lags.groupBy("sending_facility").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select("sending_facility", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


_SENT_OK = r"regexp_full_match(s, '(\d{8})(\d{4})(?:(\d{2})(?:\.(\d+))?)?([+-]\d{4})?')"

APPROX_ARRIVAL_LAG_QUANTILES_SQL = with_ctes(LAB_PARSE_CTE) + f"""
, s AS (
  SELECT split_part(string_split(msh, '|')[4], '^', 1) AS sending_facility, arrived_at,
         CASE WHEN {_SENT_OK} THEN {hl7_instant_sql('s')} END AS sent_at
  FROM (SELECT *, split_part(string_split(msh, '|')[7], '^', 1) AS s FROM lab_heads)
), l AS (
  SELECT sending_facility, (epoch_us(arrived_at) - epoch_us(sent_at)) / 3600000000.0 AS lag FROM s WHERE sent_at IS NOT NULL
)
SELECT sending_facility, count(*) AS rows, quantile_disc(lag, 0.5) AS p50, quantile_disc(lag, 0.9) AS p90,
       quantile_disc(lag, 0.99) AS p99
FROM l GROUP BY 1
"""
