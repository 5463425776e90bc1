"""The stage pipeline: raw files to ``recovered_meds``.

::

    HL7 files --ingest_messages--> messages --build_lab_obs--> lab_obs ----+
                                                                            +--> recovered_meds
    FHIR files --build_medications--> medications -------------------------+

Each stage is a function from DataFrames to a DataFrame, so the stages can be
run one at a time with stored tables in between (``run_staged``) or composed
into one lazy plan (``end_to_end``). Both give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.functions import hl7 as h
from labtrail.functions.time import load_stamp_text
from labtrail.operators import cohort
from labtrail.operators.fhir import medications_from_documents
from labtrail.operators.hl7 import message_type, patient_key
from labtrail.sources import stage
from labtrail.sources.landing import COVID_GLOB, filter_file_glob

MESSAGE_COLUMNS = ("message_id", "patient_id", "message_type", "message_content", "system_timestamp")
OBSERVATION_COLUMNS = ("observation_dt", "ob_dt_cleaned", "ob_values", "ob_value_noted")
LAB_OBS_COLUMNS = MESSAGE_COLUMNS + OBSERVATION_COLUMNS


def ingest_messages(lab: DataFrame, glob: str | None = COVID_GLOB, at=None,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Landed lab files to the ``messages`` stage table.

    ``lab`` has ``file_path`` and ``message_content`` (a landing table or a
    whole-file scan renamed to those names). Files whose name does not match
    ``glob`` are dropped; ``message_id`` is the file path; the ingest stamp is
    one text for the whole run.
    """
    files = filter_file_glob(lab, glob) if glob is not None else lab
    stamp = load_stamp_text(at)
    lined = files.select(*keep, F.col("file_path").alias("message_id"), "message_content",
                         h.message_lines("message_content").alias("_lines"))
    heads = lined.select(*keep, "message_id", "message_content",
                         h.first_segment("_lines", "PID").alias("_pid"),
                         h.first_segment("_lines", "MSH").alias("_msh"))
    return heads.select(*keep, "message_id", patient_key(F.col("_pid")).alias("patient_id"),
                        message_type(F.col("_msh")).alias("message_type"), "message_content",
                        F.lit(stamp).alias("system_timestamp"))


def _observation_columns(obx: str, labels: Sequence[str]) -> list:
    values = h.observation_summary(obx)
    time = h.observation_time(F.col(obx))
    return [time.alias("observation_dt"), h.day_text(time).alias("ob_dt_cleaned"),
            values.alias("ob_values"), h.result_class(values, labels).alias("ob_value_noted")]


def build_lab_obs(messages: DataFrame, labels: Sequence[str] = h.RESULT_LABELS,
                  keep: Sequence[str] = ()) -> DataFrame:
    """``messages`` to ``lab_obs``: the five message columns plus analysis time,
    its day, every OBX-5.2 value and the result class; one row per message."""
    with_obx = messages.select(*keep, *MESSAGE_COLUMNS,
                               h.sorted_segments(h.message_lines("message_content"), "OBX").alias("_obx"))
    return with_obx.select(*keep, *MESSAGE_COLUMNS, *_observation_columns("_obx", labels))


def lab_obs_from_files(lab: DataFrame, glob: str | None = COVID_GLOB, at=None,
                       labels: Sequence[str] = h.RESULT_LABELS, keep: Sequence[str] = (),
                       msh_fields: dict[str, int] | None = None) -> DataFrame:
    """``ingest_messages`` and ``build_lab_obs`` fused into one projection, so
    each message is split into lines once. ``msh_fields`` adds columns
    ``{name: n}`` holding MSH-n.1 of the first MSH (NULL without MSH)."""
    files = filter_file_glob(lab, glob) if glob is not None else lab
    stamp = load_stamp_text(at)
    lined = files.select(*keep, F.col("file_path").alias("message_id"), "message_content",
                         h.message_lines("message_content").alias("_lines"))
    heads = lined.select(*keep, "message_id", "message_content",
                         h.first_segment("_lines", "PID").alias("_pid"),
                         h.first_segment("_lines", "MSH").alias("_msh"),
                         F.array_sort(h.segments_with_tag("_lines", "OBX")).alias("_obx"))
    extra = [h.position(F.col("_msh"), "MSH", n, 1).alias(name) for name, n in (msh_fields or {}).items()]
    return heads.select(*keep, "message_id", patient_key(F.col("_pid")).alias("patient_id"),
                        message_type(F.col("_msh")).alias("message_type"), "message_content",
                        F.lit(stamp).alias("system_timestamp"), *_observation_columns("_obx", labels), *extra)


def build_medications(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """FHIR documents (``json_text``) to the ``medications`` stage table."""
    return medications_from_documents(docs, keep)


def build_recovered_meds(lab_obs: DataFrame, medications: DataFrame, slices: int | None = None) -> DataFrame:
    """``lab_obs`` and ``medications`` to ``recovered_meds``."""
    return cohort.recovered_medications(medications, cohort.recovery_events(lab_obs, slices))


def end_to_end(lab: DataFrame, docs: DataFrame, glob: str | None = COVID_GLOB, at=None,
               stage_root: str | None = None, slices: int | None = None) -> DataFrame:
    """Raw lab files and FHIR documents to ``recovered_meds``.

    Without ``stage_root`` the whole flow is one lazy plan. With it, the
    columns of ``lab_obs`` and ``medications`` that the join reads are written
    there as Parquet and the join runs from the stored tables, which cuts the
    lineage and spares the ordered history a second parse of the raw text.
    """
    lab_obs = lab_obs_from_files(lab, glob, at)
    meds = build_medications(docs)
    if stage_root is not None:
        # Only the columns the recovery join reads are kept; raw text stays out.
        lab_obs = stage.stage_and_reload(lab_obs.select(*cohort.HISTORY_COLUMNS), f"{stage_root}/lab_obs")
        meds = stage.stage_and_reload(meds.select(*cohort.MEDICATION_OUTPUT), f"{stage_root}/medications")
    return build_recovered_meds(lab_obs, meds, slices)


def run_staged(lab: DataFrame, docs: DataFrame, stage_root: str, glob: str | None = COVID_GLOB, at=None,
               fmt: str = "parquet", slices: int | None = None) -> dict[str, DataFrame]:
    """Run the four stages one after the other, each reading the previous
    stage from storage, and return the four stored tables read back."""
    messages = stage.stage_and_reload(ingest_messages(lab, glob, at), f"{stage_root}/messages", fmt)
    lab_obs = stage.stage_and_reload(build_lab_obs(messages), f"{stage_root}/lab_obs", fmt)
    meds = stage.stage_and_reload(build_medications(docs), f"{stage_root}/medications", fmt)
    recovered = stage.stage_and_reload(build_recovered_meds(lab_obs, meds, slices),
                                       f"{stage_root}/recovered_meds", fmt)
    return {"messages": messages, "lab_obs": lab_obs, "medications": meds, "recovered_meds": recovered}
