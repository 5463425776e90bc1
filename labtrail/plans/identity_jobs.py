"""Identity and vocabulary jobs: patient identifier clusters and result wording labels.

Each job takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.functions import hl7 as h
from labtrail.operators.hl7 import patient_key
from labtrail.plans import inputs
from labtrail.plans.hl7_jobs import lab_files
from labtrail.plans.quality_jobs import coded_result_values
from labtrail.plans.sql_common import LAB_PARSE_CTE, REQUESTS_CTE, with_ctes
from labtrail.sources import landing, stage

# --- the lab patient behind a prescription --------------------------------------------------


def patient_lookup(patients: DataFrame) -> DataFrame:
    """One row for each text that can stand for a lab patient: ``candidate``,
    ``match`` and ``lab_patient_id``.

    ``patients`` has ``patient_id`` and ``pid_3``, the record number in it. A
    patient's key goes before a record number of the same text. A record number of
    several keys is ``ambiguous`` and names nobody."""
    known = patients.where("patient_id <> ''").select("patient_id", "pid_3").distinct()
    keys = known.select(F.col("patient_id").alias("candidate"), F.lit(0).alias("rank"), "patient_id")
    numbers = known.where("pid_3 <> ''").select(F.col("pid_3").alias("candidate"), F.lit(1).alias("rank"), "patient_id")
    # The least and the greatest key of each rank tell whether there are several.
    ranked = keys.unionByName(numbers).groupBy("candidate", "rank").agg(
        F.min("patient_id").alias("least"), F.max("patient_id").alias("most"))
    first = ranked.groupBy("candidate").agg(F.min(F.struct("rank", "least", "most")).alias("_first"))
    one = F.col("_first.least") == F.col("_first.most")
    return first.select("candidate", F.when(F.col("_first.rank") == 0, "key").when(one, "identifier")
                        .otherwise("ambiguous").alias("match"), F.when(one, F.col("_first.least")).alias("lab_patient_id"))


def resolve_patients(requests: DataFrame, patients: DataFrame) -> DataFrame:
    """``requests`` with ``lab_patient_id`` and ``match``, which tells how the
    patient was found: by ``key``, by ``identifier``, or not (``ambiguous``,
    ``none``). What counts of a ``subject_reference`` is the text after its last
    ``Patient/`` up to the next slash, or all of it."""
    reference = F.col("subject_reference")
    candidate = F.when(reference.contains("Patient/"), F.substring_index(
        F.substring_index(reference, "Patient/", -1), "/", 1)).otherwise(reference)
    return (requests.withColumn("candidate", candidate).join(patient_lookup(patients), "candidate", "left")
            .withColumn("match", F.coalesce("match", F.lit("none"))).drop("candidate"))


def prescription_patient_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lab patient behind every prescription."""
    pid = F.array_min(F.filter(h.message_lines("message_content"), lambda s: s.startswith("PID")))
    patients = landing.lab_messages(spark, tables_dir).select(pid.alias("_pid")).select(
        patient_key(F.col("_pid")).alias("patient_id"), h.position(F.col("_pid"), "PID", 3, 1).alias("pid_3"))
    return resolve_patients(inputs.requests(spark, tables_dir), patients).select(
        "file_path", "entry_index", "subject_reference", "lab_patient_id", "match")


PRESCRIPTION_PATIENT_RESOLUTION_SQL = with_ctes(LAB_PARSE_CTE, REQUESTS_CTE) + r"""
, keys AS (
  SELECT DISTINCT patient_id, split_part(string_split(pid, '|')[4], '^', 1) AS pid_3 FROM lab_fields WHERE patient_id <> ''
), candidates AS (
  SELECT file_path, entry_index, subject_reference,
         CASE WHEN contains(subject_reference, 'Patient/')
              THEN string_split(string_split(subject_reference, 'Patient/')[-1], '/')[1] ELSE subject_reference END AS c
  FROM requests
), counted AS (
  SELECT *, c <> '' AND EXISTS (SELECT 1 FROM keys k WHERE k.patient_id = c) AS is_key,
         (SELECT count(DISTINCT k.patient_id) FROM keys k WHERE k.pid_3 = c AND c <> '') AS owners,
         (SELECT min(k.patient_id) FROM keys k WHERE k.pid_3 = c) AS owner
  FROM candidates
)
SELECT file_path, entry_index, subject_reference,
       CASE WHEN is_key THEN c WHEN owners = 1 THEN owner END AS lab_patient_id,
       CASE WHEN is_key THEN 'key' WHEN owners = 1 THEN 'identifier' WHEN owners > 1 THEN 'ambiguous' ELSE 'none' END AS match
FROM counted
"""


# --- identifier clusters ------------------------------------------------------------------


def pid_identifiers(lab: DataFrame) -> DataFrame:
    """One row per ``PID|`` line: ``ids``, the distinct identifiers it carries.

    PID-3 is split at ``~`` into repetitions; a repetition with a non-empty
    first component gives ``component 1 + '@' + subcomponent 1 of component 4``
    (the identifier and its assigning authority)."""
    segs = lab.select(F.explode(F.filter(h.message_lines("message_content"),
                                         lambda s: s.startswith("PID|"))).alias("_pid"))
    reps = F.split(h.field_or_empty("_pid", "PID", 3), "~")
    ids = F.transform(
        F.filter(reps, lambda r: F.split_part(r, F.lit("^"), F.lit(1)) != ""),
        lambda r: F.concat(F.split_part(r, F.lit("^"), F.lit(1)), F.lit("@"),
                           F.split_part(F.split_part(r, F.lit("^"), F.lit(4)), F.lit("&"), F.lit(1))))
    return segs.select(F.array_distinct(ids).alias("ids")).where(F.size("ids") > 0)


def connected_components(nodes: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """Label every node with the least node of its connected component.

    ``nodes(id)``, ``edges(src, dst)``. Each round takes, for every node, the
    least label among itself and its neighbours, then follows the label's own
    label once (pointer jumping), which roughly halves the remaining distance
    to the component's least node. Rounds repeat until no label changes; each
    round's labels are written to ``work_dir`` to cut the lineage. All steps
    are joins and grouped minimums, so a node with many neighbours is combined
    map-side."""
    spark = nodes.sparkSession
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = stage.stage_and_reload(both.where(F.col("src") != F.col("dst")).distinct(), f"{work_dir}/edges")
    labels = stage.stage_and_reload(nodes.select("id", F.col("id").alias("label")).distinct(), f"{work_dir}/labels_0")
    round_no = 0
    while True:
        round_no += 1
        from_neighbours = both.join(labels.withColumnRenamed("id", "dst"), "dst").select(
            F.col("src").alias("id"), "label")
        lowered = labels.unionByName(from_neighbours).groupBy("id").agg(F.min("label").alias("label"))
        jumped = (lowered.alias("a").join(lowered.alias("b"), F.col("a.label") == F.col("b.id"), "left")
                  .select(F.col("a.id").alias("id"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        new_labels = stage.stage_and_reload(jumped, f"{work_dir}/labels_{round_no}")
        changed = (new_labels.alias("n").join(labels.alias("o"), "id")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new_labels
        if changed == 0:
            return spark.read.parquet(f"{work_dir}/labels_{round_no}")


def patient_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient identifiers linked by appearing in the same PID segment, grouped
    into connected clusters: ``identifier, cluster_id, cluster_size``.

    Each segment links its identifiers to its least one (a star), not to each
    other, so a segment with n identifiers adds n - 1 edges instead of all
    pairs."""
    per_segment = pid_identifiers(lab_files(spark, tables_dir))
    hub = per_segment.select(F.array_min("ids").alias("dst"), F.explode("ids").alias("src"))
    nodes = hub.select(F.col("src").alias("id")).distinct()
    work = stage.new_work_dir(spark, "identity_clusters")
    labels = connected_components(nodes, hub, work)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("id").alias("identifier"), F.col("label").alias("cluster_id"),
                                              "cluster_size")


PATIENT_IDENTITY_CLUSTERS_SQL = with_ctes(LAB_PARSE_CTE) + """
, segs AS (SELECT unnest(list_filter(lines, lambda s: starts_with(s, 'PID|'))) AS pid FROM lab_lines),
reps AS (SELECT row_number() OVER () AS seg, unnest(string_split(split_part(pid, '|', 4), '~')) AS r FROM segs),
ids AS (
  SELECT seg, split_part(r, '^', 1) || '@' || split_part(split_part(r, '^', 4), '&', 1) AS id
  FROM reps WHERE split_part(r, '^', 1) <> ''
),
hub AS (SELECT i.id AS a, m.m AS b FROM ids i JOIN (SELECT seg, min(id) AS m FROM ids GROUP BY seg) m USING (seg)),
edges AS (SELECT a, b FROM hub UNION SELECT b, a FROM hub),
nodes AS (SELECT DISTINCT id FROM ids),
RECURSIVE_PLACEHOLDER
"""


def _clusters_sql() -> str:
    # DuckDB needs WITH RECURSIVE at the top; the reachability closure is
    # fine for a check on small tables.
    body = PATIENT_IDENTITY_CLUSTERS_SQL.replace("RECURSIVE_PLACEHOLDER", """
reach(a, b) AS (SELECT id, id FROM nodes UNION SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a)
SELECT a AS identifier, min(b) AS cluster_id, count(DISTINCT b) AS cluster_size FROM reach GROUP BY a
""")
    return body.replace("WITH ", "WITH RECURSIVE ", 1)


PATIENT_IDENTITY_CLUSTERS_SQL = _clusters_sql()


# --- result wording classifier ------------------------------------------------------------

# Accented Latin letters and their plain forms, for comparing wordings.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
PLAIN = "aaaaaaceeeeiiiinooooouuuuyy"

LABELS = ("Detected", "Notdetected", "Specimen unsatisfactory", "Inconclusive")
FALLBACK_LABEL = "Inconclusive"
GRAM = 4


def normalized_wording(c) -> F.Column:
    """Wording trimmed of white space (no-break space included) and lower-cased."""
    return F.lower(F.regexp_replace(c, r"^[\s ]+|[\s ]+$", ""))


def wording_grams(text) -> F.Column:
    """Character ``GRAM``-grams of each word of a normalised, accent-free
    wording, each word padded with ``_`` at both ends."""
    plain = F.translate(text, ACCENTED, PLAIN)
    words = F.filter(F.split(F.regexp_replace(plain, r"[^a-z0-9]+", " "), " "), lambda w: w != "")
    padded = F.transform(words, lambda w: F.concat(F.lit("_"), w, F.lit("_")))
    return F.flatten(F.transform(padded, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(w) - GRAM + 1, F.lit(1))),
        lambda i: F.substring(w, i, GRAM))))


def tfidf(docs: DataFrame, key: str, n_docs: int | None, idf: DataFrame | None = None):
    """Gram weights (tf * idf) and vector norms for ``docs(key, grams)``."""
    grams = docs.select(key, F.explode("grams").alias("gram")).groupBy(key, "gram").agg(F.count(F.lit(1)).alias("tf"))
    if idf is None:
        df = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
        idf = df.select("gram", F.log((F.lit(n_docs) + 1) / (F.col("df") + 1)).alias("idf"))
    weighted = grams.join(idf, "gram").withColumn("w", F.col("tf") * (F.col("idf") + 1))
    norms = weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weighted.join(norms, key), idf


def classify_wordings(values: DataFrame, training: DataFrame) -> DataFrame:
    """Label each ``values(value)`` row from ``training(result_text, label)``.

    A value equal to a training wording after trimming and case-folding takes
    that label. Any other value takes the label of the most similar training
    wording by TF-IDF cosine similarity of word character 4-grams (accents
    removed), or ``Inconclusive`` when it shares no gram with any. The
    similarity is an equi-join of the values' grams with the training grams,
    aggregated per (value, training wording); no value is paired with a
    wording it shares nothing with."""
    train = training.select(F.monotonically_increasing_id().alias("tid"), "label",
                            normalized_wording("result_text").alias("norm"))
    train = train.withColumn("grams", wording_grams("norm"))
    n_train = train.count()
    t_w, idf = tfidf(train, "tid", n_train)
    vals = values.select("value", normalized_wording("value").alias("norm")).withColumn("grams", wording_grams("norm"))
    v_w, _ = tfidf(vals, "value", None, idf)
    sims = (v_w.select("value", "gram", F.col("w").alias("vw"), F.col("norm").alias("vn"))
            .join(t_w.select("tid", "gram", F.col("w").alias("tw"), F.col("norm").alias("tn")), "gram")
            .groupBy("value", "tid").agg((F.sum(F.col("vw") * F.col("tw")) / F.first(F.col("vn") * F.col("tn")))
                                         .alias("sim")))
    best = (sims.join(train.select("tid", "label"), "tid")
            .groupBy("value").agg(F.max_by("label", F.struct("sim", F.col("tid") * -1)).alias("nearest")))
    exact = train.groupBy("norm").agg(F.min("label").alias("exact"))
    out = (vals.join(exact, "norm", "left").join(best, "value", "left")
           .select("value", F.coalesce("exact", "nearest", F.lit(FALLBACK_LABEL)).alias("predicted_label")))
    return out


def result_text_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every coded result wording seen in lab files with its occurrences and a
    label learnt from the curated result wordings."""
    counts = coded_result_values(spark, tables_dir).groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))
    # The wordings are read several times below, the lab files only here.
    counts = stage.stage_and_reload(counts, f"{stage.new_work_dir(spark, 'wordings')}/counts")
    labelled = classify_wordings(counts.select("value"), landing.result_labels(spark, tables_dir))
    return counts.join(labelled, "value").select("value", "occurrences", "predicted_label")
