"""Recovery and prescription jobs over a folder of landing tables.

Each job takes ``(spark, tables_dir)``. The narrow ``lab_obs`` and
``medications`` stage tables are derived from the landing tables and stored
once per run (``labtrail.plans.inputs``); the cohort logic then reads only
the columns it needs from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labtrail.operators import cohort
from labtrail.plans import inputs
from labtrail.plans.sql_common import HISTORY_CTE, MEDICATIONS_CTE, REQUESTS_CTE, with_ctes


def _valid_day_sql(x: str) -> str:
    """DuckDB: DATE of an 8-digit yyyyMMdd text naming a real day, else NULL."""
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END"


_ORDER = "ob_dt_cleaned, observation_dt, message_id, ob_value_noted"


def previous_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lab_obs row with the same patient's preceding result class."""
    return cohort.previous_result(inputs.staged_lab_obs(spark, tables_dir))


PREVIOUS_RESULT_SQL = with_ctes(HISTORY_CTE) + """
SELECT message_id, patient_id, ob_dt_cleaned, observation_dt, ob_value_noted, prev_value_noted FROM hist
"""


def recovery_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lab_obs row flagged 1 when it is Notdetected right after Detected."""
    return cohort.recovery_flag(previous_result(spark, tables_dir))


RECOVERY_FLAG_SQL = with_ctes(HISTORY_CTE) + """
SELECT message_id, patient_id, ob_dt_cleaned, ob_value_noted,
       CAST(CASE WHEN ob_value_noted = 'Notdetected' AND prev_value_noted = 'Detected' THEN 1 ELSE 0 END AS INTEGER) AS qualify
FROM hist
"""


def recovery_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recovery: ``patient_id, message_id, ob_dt_cleaned``."""
    rec = cohort.recovery_events(inputs.staged_lab_obs(spark, tables_dir))
    return rec.select("patient_id", "message_id", "ob_dt_cleaned")


RECOVERY_EVENTS_SQL = with_ctes(HISTORY_CTE) + """
SELECT patient_id, message_id, ob_dt_cleaned FROM recoveries
"""


def recovered_medications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: every medication row joined to every recovery of its patient."""
    rec = cohort.recovery_events(inputs.staged_lab_obs(spark, tables_dir))
    return cohort.recovered_medications(inputs.staged_medications(spark, tables_dir), rec)


RECOVERED_MEDICATIONS_SQL = with_ctes(HISTORY_CTE, MEDICATIONS_CTE) + """
SELECT m.patient_id, m.resource_medicationReference_display, m.resource_authoredOn_dt
FROM medications m JOIN recoveries r ON m.patient_id = r.patient_id
"""

# The recovery query over the two stage tables, as SQL users write it: the
# previous result by day (with the full order so the result is determined),
# flagged, and joined to the prescriptions of the same patient.
RECOVERY_QUERY = """
SELECT m.patient_id, m.resource_medicationReference_display, m.resource_authoredOn_dt
FROM medications m
JOIN (
  SELECT patient_id,
         CASE WHEN ob_value_noted = 'Notdetected' AND prev_value_noted = 'Detected' THEN 1 ELSE 0 END AS qualify
  FROM (
    SELECT patient_id, ob_value_noted,
           lag(ob_value_noted) OVER (PARTITION BY patient_id
                                     ORDER BY ob_dt_cleaned, observation_dt, message_id, ob_value_noted) AS prev_value_noted
    FROM lab_obs
  ) h
) l ON m.patient_id = l.patient_id AND l.qualify = 1
"""


def sql_over_views(spark: SparkSession, tables_dir: str, query: str = RECOVERY_QUERY) -> DataFrame:
    """Registers the stage tables as ``lab_obs`` and ``medications`` and runs
    ``query`` over them."""
    inputs.staged_lab_obs(spark, tables_dir, columns=("*",)).createOrReplaceTempView("lab_obs")
    inputs.staged_medications(spark, tables_dir, columns=("*",)).createOrReplaceTempView("medications")
    return spark.sql(query)


SQL_OVER_VIEWS_SQL = RECOVERED_MEDICATIONS_SQL


def meds_not_on_positive_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prescriptions not written on a day the patient had a Detected result."""
    return cohort.meds_not_on_positive_day(inputs.staged_medications(spark, tables_dir),
                                           inputs.staged_lab_obs(spark, tables_dir))


MEDS_NOT_ON_POSITIVE_DAY_SQL = with_ctes(HISTORY_CTE, MEDICATIONS_CTE) + """
SELECT m.resource_medicationReference_display, m.patient_id FROM medications m
WHERE m.resource_authoredOn_dt NOT IN (
  SELECT l.ob_dt_cleaned FROM lab_obs l WHERE l.patient_id = m.patient_id AND l.ob_value_noted = 'Detected')
"""


def meds_before_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prescriptions written strictly before some Notdetected result."""
    return cohort.meds_before_negative(inputs.staged_medications(spark, tables_dir),
                                       inputs.staged_lab_obs(spark, tables_dir))


MEDS_BEFORE_NEGATIVE_SQL = with_ctes(HISTORY_CTE, MEDICATIONS_CTE) + """
SELECT m.resource_medicationReference_display, m.patient_id FROM medications m
WHERE m.patient_id IS NOT NULL AND m.resource_authoredOn_dt < ANY (
  SELECT l.ob_dt_cleaned FROM lab_obs l WHERE l.patient_id = m.patient_id AND l.ob_value_noted = 'Notdetected')
"""


def meds_treatment_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prescriptions meeting both conditions above."""
    return cohort.meds_treatment_candidates(inputs.staged_medications(spark, tables_dir),
                                            inputs.staged_lab_obs(spark, tables_dir))


MEDS_TREATMENT_CANDIDATES_SQL = with_ctes(HISTORY_CTE, MEDICATIONS_CTE) + """
SELECT m.resource_medicationReference_display, m.patient_id FROM medications m
WHERE m.resource_authoredOn_dt NOT IN (
        SELECT l.ob_dt_cleaned FROM lab_obs l WHERE l.patient_id = m.patient_id AND l.ob_value_noted = 'Detected')
  AND m.patient_id IS NOT NULL AND m.resource_authoredOn_dt < ANY (
        SELECT l.ob_dt_cleaned FROM lab_obs l WHERE l.patient_id = m.patient_id AND l.ob_value_noted = 'Notdetected')
"""


def meds_between_positive_and_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each recovery, prescriptions dated from the preceding Detected day
    through the recovery day."""
    rec = cohort.recovery_events(inputs.staged_lab_obs(spark, tables_dir))
    return cohort.meds_between_positive_and_negative(inputs.staged_medications(spark, tables_dir), rec)


MEDS_BETWEEN_POSITIVE_AND_NEGATIVE_SQL = with_ctes(HISTORY_CTE, MEDICATIONS_CTE) + """
SELECT m.patient_id, m.resource_medicationReference_display, m.resource_authoredOn_dt,
       r.positive_day, r.ob_dt_cleaned AS negative_day
FROM medications m JOIN recoveries r ON m.patient_id = r.patient_id
WHERE length(m.resource_authoredOn_dt) = 8
  AND m.resource_authoredOn_dt >= r.positive_day AND m.resource_authoredOn_dt <= r.ob_dt_cleaned
"""


def days_to_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days from the preceding Detected result to each recovery."""
    return cohort.days_to_recovery(cohort.recovery_events(inputs.staged_lab_obs(spark, tables_dir)))


DAYS_TO_RECOVERY_SQL = with_ctes(HISTORY_CTE) + f"""
SELECT patient_id, message_id, positive_day, ob_dt_cleaned AS negative_day,
       CAST(date_diff('day', {_valid_day_sql('positive_day')}, {_valid_day_sql('ob_dt_cleaned')}) AS INTEGER) AS days
FROM recoveries
"""


def relapse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detected results that follow an earlier recovery of the same patient."""
    return cohort.relapse_events(inputs.staged_lab_obs(spark, tables_dir))


RELAPSE_EVENTS_SQL = with_ctes(HISTORY_CTE) + f"""
, flagged AS (
  SELECT *, CASE WHEN ob_value_noted = 'Notdetected' AND prev_value_noted = 'Detected' THEN 1 ELSE 0 END AS q
  FROM hist WHERE patient_id IS NOT NULL
), counted AS (
  SELECT *, coalesce(sum(q) OVER (PARTITION BY patient_id ORDER BY {_ORDER}
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
  FROM flagged
)
SELECT patient_id, message_id, ob_dt_cleaned, CAST(prior AS BIGINT) AS prior_recoveries
FROM counted WHERE ob_value_noted = 'Detected' AND prior > 0
"""


def result_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of transitions between consecutive result classes."""
    return cohort.result_transition_counts(inputs.staged_lab_obs(spark, tables_dir))


RESULT_TRANSITION_COUNTS_SQL = with_ctes(HISTORY_CTE) + """
SELECT prev_value_noted AS from_value, ob_value_noted AS to_value, count(*) AS transitions,
       count(DISTINCT patient_id) AS patients
FROM hist WHERE patient_id IS NOT NULL AND prev_value_noted IS NOT NULL
GROUP BY 1, 2
"""


def test_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes of valid-day results separated by gaps of more than 14 days."""
    return cohort.test_episodes(inputs.staged_lab_obs(spark, tables_dir))


TEST_EPISODES_SQL = with_ctes(HISTORY_CTE) + f"""
, v AS (
  SELECT *, {_valid_day_sql('ob_dt_cleaned')} AS d FROM lab_obs WHERE patient_id IS NOT NULL
), p AS (
  SELECT *, lag(d) OVER (PARTITION BY patient_id ORDER BY {_ORDER}) AS pd FROM v WHERE d IS NOT NULL
), s AS (
  SELECT *, CASE WHEN pd IS NULL OR date_diff('day', pd, d) > 14 THEN 1 ELSE 0 END AS new FROM p
), e AS (
  SELECT *, sum(new) OVER (PARTITION BY patient_id ORDER BY {_ORDER} ROWS UNBOUNDED PRECEDING) AS episode FROM s
)
SELECT patient_id, CAST(episode AS INTEGER) AS episode, min(ob_dt_cleaned) AS start_day, max(ob_dt_cleaned) AS end_day,
       count(*) AS tests, CAST(sum(CASE WHEN ob_value_noted = 'Detected' THEN 1 ELSE 0 END) AS BIGINT) AS positives,
       last(ob_value_noted = 'Notdetected' ORDER BY {_ORDER}) AS ended_negative
FROM e GROUP BY patient_id, episode
"""


def patient_current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's latest result class and day, with the number of results."""
    return cohort.patient_current_status(inputs.staged_lab_obs(spark, tables_dir))


PATIENT_CURRENT_STATUS_SQL = with_ctes(HISTORY_CTE) + f"""
SELECT patient_id, last(ob_dt_cleaned ORDER BY {_ORDER}) AS last_day,
       last(ob_value_noted ORDER BY {_ORDER}) AS last_value_noted,
       last(message_id ORDER BY {_ORDER}) AS last_message_id, count(*) AS results
FROM lab_obs WHERE patient_id IS NOT NULL GROUP BY patient_id
"""


def last_results_per_patient(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most recent lab results of each patient."""
    return cohort.last_results_per_patient(inputs.staged_lab_obs(spark, tables_dir), k)


LAST_RESULTS_PER_PATIENT_SQL = with_ctes(HISTORY_CTE) + """
SELECT patient_id, CAST(r AS INTEGER) AS recency, message_id, ob_dt_cleaned, ob_value_noted FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY ob_dt_cleaned DESC, observation_dt DESC,
                               message_id DESC, ob_value_noted DESC) AS r
  FROM lab_obs WHERE patient_id IS NOT NULL)
WHERE r <= 3
"""


def first_positive_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's first Detected day and number of Detected results."""
    return cohort.first_positive_per_patient(inputs.staged_lab_obs(spark, tables_dir))


FIRST_POSITIVE_PER_PATIENT_SQL = with_ctes(HISTORY_CTE) + """
SELECT patient_id, min(ob_dt_cleaned) AS first_positive_day, count(*) AS n_positive
FROM lab_obs WHERE patient_id IS NOT NULL AND ob_value_noted = 'Detected' AND ob_dt_cleaned <> ''
GROUP BY patient_id
"""


def time_to_negative_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long patients stay positive, with those never seen negative."""
    return cohort.time_to_negative_curve(inputs.staged_lab_obs(spark, tables_dir))


TIME_TO_NEGATIVE_CURVE_SQL = with_ctes(HISTORY_CTE) + f"""
, dated AS (
  SELECT patient_id, ob_value_noted, {_valid_day_sql('ob_dt_cleaned')} AS day FROM lab_obs WHERE patient_id IS NOT NULL
), starts AS (
  SELECT patient_id, min(day) AS start FROM dated WHERE ob_value_noted = 'Detected' AND day IS NOT NULL GROUP BY ALL
), ends AS (
  SELECT start, (SELECT min(day) FROM dated d WHERE d.patient_id = s.patient_id AND day > start
                 AND ob_value_noted = 'Notdetected') AS negative,
         (SELECT max(day) FROM dated d WHERE d.patient_id = s.patient_id) AS last
  FROM starts s
), times AS (
  SELECT CAST(coalesce(negative, last) - start AS INTEGER) AS days, negative IS NOT NULL AS event FROM ends
), steps AS (
  SELECT days, (SELECT count(*) FROM times t WHERE t.days >= e.days) AS at_risk, count(*) AS events
  FROM times e WHERE event GROUP BY days
), curve AS (
  SELECT *, product(1 - events / at_risk) OVER (ORDER BY days) AS still_positive,
         sum(CASE WHEN at_risk > events THEN events / (at_risk * (at_risk - events)) END) OVER (ORDER BY days) AS v
  FROM steps
)
SELECT days, at_risk, events, still_positive,
       CASE WHEN still_positive > 0 THEN still_positive * sqrt(v) END AS std_error
FROM curve
"""


def latest_result_before_prescription(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each prescription, the patient's latest lab result on or before its day."""
    return cohort.latest_result_before_prescription(inputs.staged_medications(spark, tables_dir),
                                                    inputs.staged_lab_obs(spark, tables_dir))


LATEST_RESULT_BEFORE_PRESCRIPTION_SQL = with_ctes(HISTORY_CTE, MEDICATIONS_CTE) + f"""
, labs AS (
  SELECT * FROM lab_obs WHERE patient_id IS NOT NULL AND {_valid_day_sql('ob_dt_cleaned')} IS NOT NULL
), meds AS (
  SELECT * FROM medications WHERE patient_id IS NOT NULL AND {_valid_day_sql('resource_authoredOn_dt')} IS NOT NULL
)
SELECT m.id, m.patient_id, m.resource_authoredOn_dt,
  (SELECT last(l.ob_dt_cleaned ORDER BY l.ob_dt_cleaned, l.observation_dt, l.message_id, l.ob_value_noted)
     FROM labs l WHERE l.patient_id = m.patient_id AND l.ob_dt_cleaned <= m.resource_authoredOn_dt) AS result_day,
  (SELECT last(l.ob_value_noted ORDER BY l.ob_dt_cleaned, l.observation_dt, l.message_id, l.ob_value_noted)
     FROM labs l WHERE l.patient_id = m.patient_id AND l.ob_dt_cleaned <= m.resource_authoredOn_dt) AS result_value_noted
FROM meds m
"""


def recovered_without_meds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients who recovered but have no prescription row."""
    rec = cohort.recovery_events(inputs.staged_lab_obs(spark, tables_dir))
    return cohort.recovered_without_meds(rec, inputs.staged_medications(spark, tables_dir))


RECOVERED_WITHOUT_MEDS_SQL = with_ctes(HISTORY_CTE, MEDICATIONS_CTE) + """
SELECT patient_id, count(*) AS recoveries, min(ob_dt_cleaned) AS first_recovery_day FROM recoveries r
WHERE NOT EXISTS (SELECT 1 FROM medications m WHERE m.patient_id = r.patient_id)
GROUP BY patient_id
"""


def lab_fhir_patient_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which patient keys appear in lab results, prescriptions, or both."""
    lab_obs = inputs.staged_lab_obs(spark, tables_dir)
    return cohort.lab_fhir_patient_coverage(lab_obs, inputs.staged_medications(spark, tables_dir),
                                            cohort.recovery_events(lab_obs))


LAB_FHIR_PATIENT_COVERAGE_SQL = with_ctes(HISTORY_CTE, MEDICATIONS_CTE) + """
, l AS (SELECT patient_id, count(*) AS n FROM lab_obs WHERE patient_id IS NOT NULL GROUP BY 1),
  m AS (SELECT patient_id, count(*) AS n FROM medications WHERE patient_id IS NOT NULL GROUP BY 1),
  r AS (SELECT patient_id, count(*) AS n FROM recoveries GROUP BY 1)
SELECT coalesce(l.patient_id, m.patient_id) AS patient_id, coalesce(l.n, 0) AS lab_rows, coalesce(m.n, 0) AS med_rows,
       coalesce(r.n, 0) AS recoveries, coalesce(l.n, 0) > 0 AND coalesce(m.n, 0) > 0 AS in_both
FROM l FULL JOIN m ON l.patient_id = m.patient_id
LEFT JOIN r ON r.patient_id = coalesce(l.patient_id, m.patient_id)
"""


def top_drugs_among_recovered(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` drug names seen most often in recovered_meds."""
    return cohort.top_drugs_among_recovered(recovered_medications(spark, tables_dir), k)


TOP_DRUGS_AMONG_RECOVERED_SQL = with_ctes(HISTORY_CTE, MEDICATIONS_CTE) + """
, rm AS (
  SELECT m.patient_id, lower(regexp_replace(m.resource_medicationReference_display, '^\\s+|\\s+$', '', 'g')) AS drug
  FROM medications m JOIN recoveries r ON m.patient_id = r.patient_id
), c AS (
  SELECT drug, count(*) AS rows, count(DISTINCT patient_id) AS patients FROM rm
  WHERE drug IS NOT NULL AND drug <> '' GROUP BY drug
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, drug) AS INTEGER) AS rank, drug, rows, patients
FROM c QUALIFY rank <= 10
"""


def recovered_medications_all_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recovery join over every MedicationRequest of every bundle."""
    rec = cohort.recovery_events(inputs.staged_lab_obs(spark, tables_dir))
    return cohort.recovered_requests(inputs.staged_requests(spark, tables_dir), rec)


RECOVERED_MEDICATIONS_ALL_ENTRIES_SQL = with_ctes(HISTORY_CTE, REQUESTS_CTE) + """
SELECT q.patient_id, q.request_id, q.drug, q.authored_day
FROM requests q JOIN recoveries r ON q.patient_id = r.patient_id
"""


def meds_within_days_after_positive(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    """Prescriptions of any bundle entry written within ``days`` days after a
    Detected result of the same patient."""
    return cohort.meds_within_days_after_positive(inputs.staged_requests(spark, tables_dir),
                                                  inputs.staged_lab_obs(spark, tables_dir), days)


MEDS_WITHIN_DAYS_AFTER_POSITIVE_SQL = with_ctes(HISTORY_CTE, REQUESTS_CTE) + f"""
, pos AS (
  SELECT patient_id, message_id, ob_dt_cleaned AS positive_day, {_valid_day_sql('ob_dt_cleaned')} AS pd
  FROM lab_obs WHERE patient_id IS NOT NULL AND ob_value_noted = 'Detected'
), rq AS (
  SELECT *, {_valid_day_sql('authored_day')} AS ad FROM requests WHERE patient_id IS NOT NULL
)
SELECT p.patient_id, p.message_id, p.positive_day, q.request_id, q.drug, q.authored_day,
       CAST(date_diff('day', p.pd, q.ad) AS INTEGER) AS days_after
FROM pos p JOIN rq q ON p.patient_id = q.patient_id
WHERE p.pd IS NOT NULL AND q.ad IS NOT NULL AND q.ad >= p.pd AND q.ad <= p.pd + INTERVAL 14 DAY
"""
