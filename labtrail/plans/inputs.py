"""Shared inputs of the jobs: stage tables derived from a folder of landing tables.

Jobs that follow patient histories or join prescriptions read the two stage
tables in their narrow form (no raw text) from Parquet written once per run
under the shared work folder. This matters at scale for two reasons:

* Parsing is the expensive part. Ordered-history jobs sample their input to
  find range bounds and read it again to process it; from a stored table both
  passes read a few narrow columns instead of parsing every message twice.
* Filters derived by Catalyst (``patient_id IS NOT NULL`` from a join) are
  pushed down to the Parquet scan instead of being evaluated by re-running the
  parser inside a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labtrail.operators.cohort import HISTORY_COLUMNS
from labtrail.operators.fhir import fhir_all_medication_requests
from labtrail.plans import pipelines
from labtrail.sources import landing, stage

NARROW_LAB_OBS = HISTORY_COLUMNS
NARROW_MEDICATIONS = ("id", "resource_medicationReference_display", "resource_authoredOn_dt", "patient_id")


def lab_obs(spark: SparkSession, tables_dir: str, glob: str | None = landing.COVID_GLOB, at=None) -> DataFrame:
    """``lab_obs`` computed from the landing table (lazy)."""
    lab = landing.lab_messages(spark, tables_dir)
    return pipelines.lab_obs_from_files(lab, glob, at)


def medications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``medications`` computed from the landing table (lazy)."""
    docs = landing.rx_documents(spark, tables_dir)
    return pipelines.build_medications(docs)


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every MedicationRequest entry (lazy)."""
    docs = landing.rx_documents(spark, tables_dir)
    return fhir_all_medication_requests(docs)


def staged_lab_obs(spark: SparkSession, tables_dir: str, columns=NARROW_LAB_OBS, job: str = "lab_obs") -> DataFrame:
    """Narrow ``lab_obs`` written once to the work folder and read back."""
    path = stage.new_work_dir(spark, job)
    return stage.stage_and_reload(lab_obs(spark, tables_dir).select(*columns), f"{path}/lab_obs")


def staged_medications(spark: SparkSession, tables_dir: str, columns=NARROW_MEDICATIONS,
                       job: str = "medications") -> DataFrame:
    """Narrow ``medications`` written once to the work folder and read back."""
    path = stage.new_work_dir(spark, job)
    return stage.stage_and_reload(medications(spark, tables_dir).select(*columns), f"{path}/medications")


def staged_requests(spark: SparkSession, tables_dir: str, job: str = "requests") -> DataFrame:
    """All MedicationRequest entries written once to the work folder and read back."""
    path = stage.new_work_dir(spark, job)
    return stage.stage_and_reload(requests(spark, tables_dir), f"{path}/requests")
