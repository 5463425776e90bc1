"""Surveillance of facilities and assays, over a folder of landing tables.

Each job takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.functions.time import valid_day
from labtrail.operators import hl7 as ops
from labtrail.operators import surveillance
from labtrail.plans.cohort_jobs import _valid_day_sql
from labtrail.plans.quality_jobs import latest_message_versions
from labtrail.plans.report_jobs import lab_obs_with_facility
from labtrail.plans.sql_common import LAB_OBS_CTE, with_ctes
from labtrail.sources import stage


def outbreak_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with unusually many positive patients at a facility."""
    return surveillance.outbreak_signals(lab_obs_with_facility(spark, tables_dir))


OUTBREAK_SIGNALS_SQL = with_ctes(LAB_OBS_CTE) + f"""
, results AS (
  SELECT coalesce('F' || split_part(string_split(msh, '|')[4], '^', 1), '') AS facility,
         {_valid_day_sql('ob_dt_cleaned')} AS day, patient_id, ob_value_noted FROM lab_obs
), spans AS (SELECT facility, min(day) AS first_day, max(day) AS last_day FROM results WHERE day IS NOT NULL GROUP BY 1
), every_day AS (
  SELECT facility, first_day, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
), series AS (
  SELECT e.facility, e.first_day, e.day, count(DISTINCT patient_id) FILTER (ob_value_noted = 'Detected') AS positives
  FROM every_day e LEFT JOIN results r ON r.facility = e.facility AND r.day = e.day GROUP BY 1, 2, 3
), judged AS (
  SELECT *, sum(positives) OVER w AS s, sum(positives * positives) OVER w AS q,
         avg(positives) OVER w AS baseline_mean, stddev_samp(positives) OVER w AS baseline_sd
  FROM series WINDOW w AS (PARTITION BY facility ORDER BY day ROWS BETWEEN 9 PRECEDING AND 3 PRECEDING)
)
SELECT nullif(facility, '')[2:] AS sending_facility, day, positives, baseline_mean, baseline_sd FROM judged
WHERE day >= first_day + 9 AND 7 * positives > s AND 2 * (7 * positives - s) ** 2 > 21 * (7 * q - s * s)
"""


def assay_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which a test's numbers are spread differently than before."""
    files = latest_message_versions(spark, tables_dir).select("file_path", "message_content")
    observed = ops.typed_observations(files, keep=(), extra={"_day": (19, 1)})
    return surveillance.assay_drift(observed.withColumn("day", valid_day(F.substring("_day", 1, 8))),
                                    stage.new_work_dir(spark, "assay_drift"))
