"""FHIR prescription jobs.

The stage jobs reproduce the established ``medications`` table: only entry 0
of each document is read and the drug comes from
``medicationReference.display``. ``fhir_all_medication_requests`` is the
complete view: every MedicationRequest entry of every document, with the drug
taken from either drug field. All jobs are narrow (no shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.functions import fhir as fx
from labtrail.sources.landing import fhir_json_scan

MEDICATION_COLUMNS = (
    "id", "resource_medicationReference_display", "resource_subject_reference",
    "resource_requester_reference", "resource_authoredOn", "resource_authoredOn_dt", "patient_id",
)


def fhir_entry_lists(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keeps the document ``id`` and its ``entry`` array as ``entry_list``."""
    return parsed.select(*keep, F.col("doc.id").alias("id"), F.col("doc.entry").alias("entry_list"))


def fhir_first_entry(entries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keeps only entry 0 as ``entry_list_0``; NULL for a missing or empty list."""
    return entries.select(*keep, "id", F.get("entry_list", 0).alias("entry_list_0"))


def fhir_medication_fields(first: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flattens the four prescription fields of entry 0; ``id`` stays the
    document's id."""
    r = F.col("entry_list_0.resource")
    return first.select(
        *keep, "id",
        r.getField("medicationReference").getField("display").alias("resource_medicationReference_display"),
        r.getField("subject").getField("reference").alias("resource_subject_reference"),
        r.getField("requester").getField("reference").alias("resource_requester_reference"),
        r.getField("authoredOn").alias("resource_authoredOn"),
    )


def fhir_authored_day(fields: DataFrame) -> DataFrame:
    """Adds ``resource_authoredOn_dt``: the first 10 characters of
    ``resource_authoredOn`` with hyphens removed."""
    return fields.withColumn("resource_authoredOn_dt", fx.authored_day("resource_authoredOn"))


def fhir_patient_key(fields: DataFrame) -> DataFrame:
    """Adds ``patient_id``: the second ``/`` piece of the subject reference."""
    return fields.withColumn("patient_id", fx.patient_key("resource_subject_reference"))


def medications_from_documents(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Documents (``json_text``) to the ``medications`` columns, one row each."""
    return medications_from_parsed(fhir_json_scan(docs), keep)


def medications_from_parsed(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parsed documents (``doc``) to the ``medications`` columns, one row each."""
    out = fhir_patient_key(fhir_authored_day(
        fhir_medication_fields(fhir_first_entry(fhir_entry_lists(parsed, keep), keep), keep)))
    return out.select(*keep, *MEDICATION_COLUMNS)


def fhir_all_medication_requests(docs: DataFrame) -> DataFrame:
    """One row per MedicationRequest entry of every parsable document:
    ``file_path, bundle_id, entry_index, request_id, drug, subject_reference,
    requester_reference, authored_on, authored_day, patient_id``."""
    parsed = fhir_json_scan(docs)
    exploded = parsed.select(
        "file_path", F.col("doc.id").alias("bundle_id"),
        F.posexplode("doc.entry").alias("entry_index", "e"),
    )
    r = F.col("e.resource")
    requests = exploded.where(r.getField("resourceType") == "MedicationRequest")
    return requests.select(
        "file_path", "bundle_id", F.col("entry_index").cast("int").alias("entry_index"),
        r.getField("id").alias("request_id"), fx.drug_name(r).alias("drug"),
        r.getField("subject").getField("reference").alias("subject_reference"),
        r.getField("requester").getField("reference").alias("requester_reference"),
        r.getField("authoredOn").alias("authored_on"),
    ).withColumns({
        "authored_day": fx.authored_day("authored_on"),
        "patient_id": fx.patient_key("subject_reference"),
    })
