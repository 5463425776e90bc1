"""Jobs on prescriptions around infections, over a folder of landing tables.

Each job takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labtrail.operators import cohort, treatment
from labtrail.plans import inputs
from labtrail.plans.cohort_jobs import TEST_EPISODES_SQL, _valid_day_sql
from labtrail.plans.sql_common import LAB_OBS_CTE, REQUESTS_CTE, with_ctes
from labtrail.sources import stage


def patient_episode_medications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prescriptions written during each test episode or up to 14 days after it."""
    episodes = cohort.test_episodes(inputs.staged_lab_obs(spark, tables_dir))
    return treatment.patient_episode_medications(episodes, inputs.staged_requests(spark, tables_dir))


PATIENT_EPISODE_MEDICATIONS_SQL = with_ctes(REQUESTS_CTE) + f"""
, episodes AS ({TEST_EPISODES_SQL}), written AS (SELECT *, {_valid_day_sql('authored_day')} AS written_on FROM requests)
SELECT e.patient_id, e.episode, e.start_day, e.end_day, r.request_id, r.drug, r.authored_day,
       CAST(date_diff('day', strptime(e.start_day, '%Y%m%d')::DATE, r.written_on) AS INTEGER) AS days_from_start
FROM episodes e JOIN written r ON e.patient_id = r.patient_id
WHERE r.written_on BETWEEN strptime(e.start_day, '%Y%m%d')::DATE AND strptime(e.end_day, '%Y%m%d')::DATE + 14
"""


def frequent_drug_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drugs that recovered patients were often prescribed together."""
    recoveries = cohort.recovery_events(inputs.staged_lab_obs(spark, tables_dir))
    return treatment.frequent_drug_combinations(inputs.requests(spark, tables_dir), recoveries,
                                                stage.new_work_dir(spark, "drug_combinations"))


def drug_recovery_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often patients recovered with each drug and without it."""
    return treatment.drug_recovery_comparison(inputs.staged_lab_obs(spark, tables_dir),
                                              inputs.staged_requests(spark, tables_dir))


DRUG_RECOVERY_COMPARISON_SQL = with_ctes(LAB_OBS_CTE, REQUESTS_CTE) + f"""
, days AS (SELECT patient_id, ob_value_noted, {_valid_day_sql('ob_dt_cleaned')} AS day FROM lab_obs
), positive AS (
  SELECT patient_id, min(day) AS day0 FROM days
  WHERE patient_id IS NOT NULL AND day IS NOT NULL AND ob_value_noted = 'Detected' GROUP BY 1
), cohort AS (
  SELECT *, EXISTS (SELECT 1 FROM days d WHERE d.patient_id = p.patient_id AND ob_value_noted = 'Notdetected'
                    AND d.day BETWEEN day0 + 1 AND day0 + 28) AS recovered
  FROM positive p
), drugs AS (
  SELECT patient_id, lower(regexp_replace(drug, '^\\s+|\\s+$', '', 'g')) AS drug, {_valid_day_sql('authored_day')} AS day
  FROM requests
), taken AS (
  SELECT DISTINCT c.patient_id, drug FROM cohort c JOIN drugs d ON c.patient_id = d.patient_id
  WHERE drug <> '' AND day BETWEEN day0 AND day0 + 14
), counts AS (
  SELECT n.drug, count(t.drug) AS exposed, count(*) FILTER (t.drug IS NOT NULL AND recovered) AS exposed_recovered,
         count(*) - count(t.drug) AS unexposed, count(*) FILTER (t.drug IS NULL AND recovered) AS unexposed_recovered
  FROM (SELECT DISTINCT drug FROM taken) n CROSS JOIN cohort c
  LEFT JOIN taken t ON t.patient_id = c.patient_id AND t.drug = n.drug GROUP BY 1
), ratios AS (
  SELECT *, CASE WHEN unexposed_recovered > 0
                 THEN (exposed_recovered / exposed) / (unexposed_recovered / unexposed) END AS risk_ratio
  FROM counts
), errors AS (
  SELECT *, CASE WHEN risk_ratio > 0 THEN sqrt(1 / exposed_recovered - 1 / exposed + 1 / unexposed_recovered
                                               - 1 / unexposed) END AS s
  FROM ratios
)
SELECT drug, exposed, exposed_recovered, unexposed, unexposed_recovered, risk_ratio,
       risk_ratio * exp(-1.96 * s) AS ci_low, risk_ratio * exp(1.96 * s) AS ci_high
FROM errors
"""
