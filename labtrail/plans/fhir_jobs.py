"""Prescription-document jobs over ``rx_documents``.

Each job takes ``(spark, tables_dir)``. Documents are parsed once with the
declared schema; everything after the parse is column expressions and
aggregations with partial (map-side) combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtrail.functions import fhir as fx
from labtrail.functions.time import valid_day
from labtrail.operators import fhir as ops
from labtrail.plans import inputs
from labtrail.plans.sql_common import MEDICATIONS_CTE, REQUESTS_CTE, with_ctes
from labtrail.sources import landing


def _first_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = landing.rx_documents(spark, tables_dir)
    parsed = landing.fhir_json_scan(docs)
    return ops.fhir_medication_fields(ops.fhir_first_entry(ops.fhir_entry_lists(parsed)))


def fhir_medication_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four prescription fields of entry 0 with the document id."""
    return _first_entries(spark, tables_dir)


FHIR_MEDICATION_FIELDS_SQL = with_ctes(MEDICATIONS_CTE) + """
SELECT id, resource_medicationReference_display, resource_subject_reference, resource_requester_reference,
       resource_authoredOn
FROM medications
"""


def fhir_authored_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prescription day text ``yyyyMMdd`` cut from ``authoredOn``."""
    return ops.fhir_authored_day(_first_entries(spark, tables_dir)).select(
        "id", "resource_authoredOn", "resource_authoredOn_dt")


FHIR_AUTHORED_DAY_SQL = with_ctes(MEDICATIONS_CTE) + """
SELECT id, resource_authoredOn, resource_authoredOn_dt FROM medications
"""


def fhir_patient_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The patient key: the second ``/`` piece of the subject reference."""
    return ops.fhir_patient_key(_first_entries(spark, tables_dir)).select(
        "id", "resource_subject_reference", "patient_id")


FHIR_PATIENT_KEY_SQL = with_ctes(MEDICATIONS_CTE) + """
SELECT id, resource_subject_reference, patient_id FROM medications
"""


def fhir_all_medication_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every MedicationRequest entry of every document, drug from either field."""
    return inputs.requests(spark, tables_dir)


FHIR_ALL_MEDICATION_REQUESTS_SQL = with_ctes(REQUESTS_CTE) + """
SELECT file_path, bundle_id, entry_index, request_id, drug, subject_reference, requester_reference,
       authored_on, authored_day, patient_id
FROM requests
"""


def document_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per top-level resource type (NULL for unparsable text), with
    entry counts."""
    docs = landing.rx_documents(spark, tables_dir)
    parsed = landing.fhir_json_scan(docs)
    n = F.coalesce(F.size("doc.entry"), F.lit(0))
    n = F.when(n < 0, F.lit(0)).otherwise(n)
    mr = F.coalesce(F.size(F.filter("doc.entry", lambda e: e["resource"]["resourceType"] == "MedicationRequest")),
                    F.lit(0))
    mr = F.when(mr < 0, F.lit(0)).otherwise(mr)
    return parsed.groupBy(F.col("doc.resourceType").alias("resourceType")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(n > 0, 1)).alias("with_entries"),
        F.sum(n).cast("long").alias("entries"),
        F.sum(mr).cast("long").alias("medication_requests"),
    )


DOCUMENT_TYPE_PROFILE_SQL = with_ctes(MEDICATIONS_CTE) + """
, d AS (
  SELECT json_extract_string(j, '$.resourceType') AS resourceType,
         CASE WHEN json_type(json_extract(j, '$.entry')) = 'ARRAY' THEN json_array_length(json_extract(j, '$.entry')) ELSE 0 END AS n,
         CASE WHEN json_type(json_extract(j, '$.entry')) = 'ARRAY'
              THEN len(list_filter(json_extract_string(j, '$.entry[*].resource.resourceType'), lambda t: t = 'MedicationRequest'))
              ELSE 0 END AS mr
  FROM rx_docs
)
SELECT resourceType, count(*) AS documents, count(CASE WHEN n > 0 THEN 1 END) AS with_entries,
       CAST(sum(n) AS BIGINT) AS entries, CAST(sum(mr) AS BIGINT) AS medication_requests
FROM d GROUP BY resourceType
"""


def day_status(day: str = "resource_authoredOn_dt"):
    """``missing``, ``valid`` (a real yyyyMMdd date), ``partial`` (6 or 4 digits)
    or ``invalid``."""
    d = F.col(day)
    return (F.when(d.isNull(), F.lit("missing"))
            .when(valid_day(d).isNotNull(), F.lit("valid"))
            .when(d.rlike(r"^([0-9]{6}|[0-9]{4})$"), F.lit("partial"))
            .otherwise(F.lit("invalid")))


def authored_day_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each medications row with the status of its day text."""
    meds = inputs.medications(spark, tables_dir)
    return meds.select("id", "resource_authoredOn", "resource_authoredOn_dt", day_status().alias("day_status"))


AUTHORED_DAY_VALIDATION_SQL = with_ctes(MEDICATIONS_CTE) + """
SELECT id, resource_authoredOn, resource_authoredOn_dt,
  CASE WHEN resource_authoredOn_dt IS NULL THEN 'missing'
       WHEN regexp_full_match(resource_authoredOn_dt, '[0-9]{8}') AND try_strptime(resource_authoredOn_dt, '%Y%m%d') IS NOT NULL THEN 'valid'
       WHEN regexp_full_match(resource_authoredOn_dt, '[0-9]{6}|[0-9]{4}') THEN 'partial'
       ELSE 'invalid' END AS day_status
FROM medications
"""


def prescriptions_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, documents, distinct drugs and day range per patient key."""
    req = inputs.requests(spark, tables_dir).where(F.col("patient_id").isNotNull())
    day8 = F.when(F.length("authored_day") == 8, F.col("authored_day"))
    return req.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("file_path").alias("documents"),
        F.countDistinct(fx.trimmed_drug("drug")).alias("drugs"),
        F.min(day8).alias("first_day"), F.max(day8).alias("last_day"),
    )


PRESCRIPTIONS_PER_PATIENT_SQL = with_ctes(REQUESTS_CTE) + """
SELECT patient_id, count(*) AS requests, count(DISTINCT file_path) AS documents,
       count(DISTINCT lower(regexp_replace(drug, '^\\s+|\\s+$', '', 'g'))) AS drugs,
       min(CASE WHEN length(authored_day) = 8 THEN authored_day END) AS first_day,
       max(CASE WHEN length(authored_day) = 8 THEN authored_day END) AS last_day
FROM requests WHERE patient_id IS NOT NULL GROUP BY patient_id
"""


def requester_prescription_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, patients and documents per requesting practitioner reference."""
    req = inputs.requests(spark, tables_dir)
    return req.groupBy("requester_reference").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("patient_id").alias("patients"),
        F.countDistinct("file_path").alias("documents"))


REQUESTER_PRESCRIPTION_COUNTS_SQL = with_ctes(REQUESTS_CTE) + """
SELECT requester_reference, count(*) AS requests, count(DISTINCT patient_id) AS patients,
       count(DISTINCT file_path) AS documents
FROM requests GROUP BY requester_reference
"""


def approx_top_drugs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent normalised drug names over all requests.

    Counts are exact: a grouped count is combined map-side, so only one row
    per drug and task is shuffled, and the number of distinct drug names is
    small. Exact counts meet any count-error bound."""
    req = inputs.requests(spark, tables_dir)
    counts = (req.select(fx.normalized_drug("drug").alias("drug")).where(F.col("drug").isNotNull())
              .groupBy("drug").agg(F.count(F.lit(1)).alias("count_estimate")))
    top = counts.orderBy(F.col("count_estimate").desc(), F.col("drug").asc()).limit(k)
    w = Window.orderBy(F.col("count_estimate").desc(), F.col("drug").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "drug", "count_estimate")


APPROX_TOP_DRUGS_SQL = with_ctes(REQUESTS_CTE) + """
, c AS (
  SELECT nullif(lower(regexp_replace(drug, '^\\s+|\\s+$', '', 'g')), '') AS drug, count(*) AS count_estimate
  FROM requests GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY count_estimate DESC, drug) AS INTEGER) AS rank, drug, count_estimate
FROM c WHERE drug IS NOT NULL QUALIFY rank <= 10
"""
