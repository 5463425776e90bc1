"""Continuous ingest with Structured Streaming.

Lab files and FHIR documents land as Parquet files with the landing-table
columns (``file_path, arrived_at, message_content`` or ``json_text``). Each
job here reads a landing folder as a stream and keeps a result folder up to
date. Progress lives in a checkpoint folder, so a stopped query restarts where
it stopped: the file source remembers which files it has read, and every sink
is either Spark's exactly-once file sink or a per-batch write that replaces
its own output when a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from labtrail.functions import hl7 as h
from labtrail.functions.time import hl7_instant_minutes, utc_date
from labtrail.operators import cohort
from labtrail.operators.fhir import MEDICATION_COLUMNS, medications_from_documents
from labtrail.plans.pipelines import lab_obs_from_files
from labtrail.sources import stage
from labtrail.sources.landing import COVID_GLOB

LAB_LANDING_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("message_content", T.StringType()),
])
RX_LANDING_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("json_text", T.StringType()),
])

LAB_OBS_STREAM_COLUMNS = ("message_id", "arrived_at", "patient_id", "message_type", "observation_dt",
                          "ob_dt_cleaned", "ob_values", "ob_value_noted")


def read_landing_stream(spark: SparkSession, landing: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder of Parquet files as a stream, oldest files first. With
    ``max_files_per_trigger``, a backlog is taken in batches of so many files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _start(df: DataFrame, sink: str, checkpoint: str, available_now: bool, mode: str = "append",
           fmt: str = "parquet") -> StreamingQuery:
    writer = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink)


def start_message_ingest(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                         glob: str | None = COVID_GLOB, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append ``lab_obs`` rows (with ``arrived_at``, without the raw text and
    stamp) for every new lab file matching ``glob`` to the Parquet folder
    ``sink``. Spark's file sink commits each batch once, so a restart neither
    loses nor repeats files."""
    stream = read_landing_stream(spark, landing, LAB_LANDING_SCHEMA, max_files_per_trigger)
    rows = lab_obs_from_files(stream, glob, keep=("arrived_at",)).select(*LAB_OBS_STREAM_COLUMNS)
    return _start(rows, sink, checkpoint, available_now)


def start_document_ingest(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append one ``medications`` row (with ``file_path`` and ``arrived_at``)
    per new FHIR document to the Parquet folder ``sink``."""
    stream = read_landing_stream(spark, landing, RX_LANDING_SCHEMA, max_files_per_trigger)
    rows = medications_from_documents(stream, keep=("file_path", "arrived_at"))
    return _start(rows.select("file_path", "arrived_at", *MEDICATION_COLUMNS), sink, checkpoint, available_now)


def windowed_result_counts(stream: DataFrame) -> DataFrame:
    """Counts per one-day UTC window of the send time (MSH-7) and result class.

    Messages without a send time are left out by their count, after grouping: a
    filter on the time would parse every message a second time."""
    lines = stream.select(h.message_lines("message_content").alias("_lines"))
    segments = lines.select(h.first_segment("_lines", "MSH").alias("_msh"), h.sorted_segments("_lines", "OBX").alias("_obx"))
    values = segments.select(utc_date(hl7_instant_minutes(h.position("_msh", "MSH", 7, 1))).alias("_day"),
                             h.observation_summary("_obx").alias("_values"))
    counted = (values.groupBy("_day", h.result_class("_values").alias("ob_value_noted"))
               .agg(F.count("_day").alias("messages")).where("messages > 0"))
    midnight = lambda days_on: F.timestamp_seconds((F.unix_date("_day") + days_on).cast("long") * 86_400)
    return counted.select(midnight(0).alias("window_start"), midnight(1).alias("window_end"), "ob_value_noted", "messages")


def start_windowed_result_counts(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                                 available_now: bool = True,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-day result counts for every lab file, however late it lands.

    No watermark is set: a late file must still update its day, and the state
    is one row per (day, class), bounded by the calendar. Each batch emits the
    full result (complete mode), which replaces the Parquet folder ``sink``."""
    counts = windowed_result_counts(read_landing_stream(spark, landing, LAB_LANDING_SCHEMA, max_files_per_trigger))

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(replace))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_recovery_detection(spark: SparkSession, landing: str, state_dir: str, checkpoint: str,
                             glob: str | None = COVID_GLOB, available_now: bool = True,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain recoveries as lab files arrive, correcting earlier output.

    Per micro-batch:

    1. the batch's narrow history rows are stored under ``history/batch_id=N``,
       in buckets of patients;
    2. for the patients in the batch, recoveries are recomputed over their
       whole stored history (a late row can cancel or create a recovery
       anywhere in it) and stored under ``recoveries/batch_id=N``, together
       with the patient list under ``touched/batch_id=N``. Only the buckets of
       these patients are read.

    The current answer for a patient is the recovery set of the latest batch
    that touched it (``current_recoveries``). Every write replaces its own
    batch folder, so a replayed batch after a restart changes nothing.
    """
    stream = read_landing_stream(spark, landing, LAB_LANDING_SCHEMA, max_files_per_trigger)
    rows = lab_obs_from_files(stream, glob).select(*cohort.HISTORY_COLUMNS).where(F.col("patient_id").isNotNull())

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stage.write_buckets(batch, "patient_id", f"{state_dir}/history/batch_id={batch_id}")
        # Schemas are given, as an empty batch leaves no file to take one from.
        columns = ", ".join(f"{c} string" for c in cohort.HISTORY_COLUMNS) + f", {stage.BUCKET} int"
        arrived = session.read.schema(columns).parquet(f"{state_dir}/history/batch_id={batch_id}")
        arrived.select("patient_id", stage.BUCKET).distinct().write.mode("overwrite").parquet(
            f"{state_dir}/touched/batch_id={batch_id}")
        touched = session.read.parquet(f"{state_dir}/touched/batch_id={batch_id}")
        stored = session.read.schema(f"{columns}, batch_id long").parquet(f"{state_dir}/history")
        history = (stored.where((F.col("batch_id") <= batch_id) & F.col(stage.BUCKET).isin(stage.buckets_of(touched)))
                   .select(*cohort.HISTORY_COLUMNS).join(touched, "patient_id", "left_semi"))
        recoveries = cohort.recovery_events(history).select("patient_id", "message_id", "ob_dt_cleaned")
        recoveries.write.mode("overwrite").parquet(f"{state_dir}/recoveries/batch_id={batch_id}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_recoveries(spark: SparkSession, state_dir: str) -> DataFrame:
    """The recoveries as of the latest batch: per patient, the set written by
    the latest batch that touched it."""
    touched = spark.read.parquet(f"{state_dir}/touched")
    latest = touched.groupBy("patient_id").agg(F.max("batch_id").alias("batch_id"))
    recs = spark.read.parquet(f"{state_dir}/recoveries")
    return recs.join(latest, ["patient_id", "batch_id"], "inner").select("patient_id", "message_id", "ob_dt_cleaned")
