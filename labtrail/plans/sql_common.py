"""Reference SQL shared by the jobs' DuckDB cross-checks.

Each job module keeps, next to its Spark code, a SQL text computing the same
result directly from the landing tables (``lab_messages``, ``rx_documents``,
``result_labels``) in DuckDB. The tests run both and compare. The SQL is
written from the table definitions, independently of the Spark code, so the
two cannot share an extraction mistake. The texts below are the common
``WITH`` items the job queries build on.
"""

# Lines of every lab file and the first PID / MSH, the sorted OBX lines.
LAB_PARSE_CTE = r"""
lab_lines AS (
  SELECT file_path, arrived_at, message_content,
         list_filter(string_split_regex(message_content, '\r\n|\r|\n'), lambda s: s <> '') AS lines
  FROM lab_messages
),
lab_heads AS (
  SELECT *,
         list_min(list_filter(lines, lambda s: starts_with(s, 'PID'))) AS pid,
         list_min(list_filter(lines, lambda s: starts_with(s, 'MSH'))) AS msh,
         list_sort(list_filter(lines, lambda s: starts_with(s, 'OBX'))) AS obx
  FROM lab_lines
),
lab_fields AS (
  SELECT *,
         split_part(string_split(pid, '|')[2], '^', 1) || split_part(string_split(pid, '|')[3], '^', 1)
           || split_part(string_split(pid, '|')[4], '^', 1) AS patient_id,
         split_part(string_split(msh, '|')[9], '^', 1) AS message_type,
         coalesce(split_part(split_part(obx[1], '|', 20), '^', 1), '') AS observation_dt,
         coalesce(array_to_string(list_transform(obx, lambda s: split_part(split_part(s, '|', 6), '^', 2) || '|'), ''), '') AS ob_values
  FROM lab_heads
),
lab_all AS (
  SELECT *, substr(observation_dt, 1, 8) AS ob_dt_cleaned,
         CASE WHEN contains(ob_values, 'Specimen unsatisfactory') THEN 'Specimen unsatisfactory'
              WHEN contains(ob_values, 'Notdetected') THEN 'Notdetected'
              WHEN contains(ob_values, 'Detected') THEN 'Detected' ELSE '' END AS ob_value_noted
  FROM lab_fields
)"""

# lab_obs: the viral-panel files only (file name glob *Covid*.txt).
LAB_OBS_CTE = LAB_PARSE_CTE + r""",
lab_obs AS (
  SELECT file_path AS message_id, * FROM lab_all
  WHERE regexp_full_match(string_split(file_path, '/')[-1], '.*Covid.*\.txt')
)"""

# Each lab_obs row with the previous row of its patient in history order.
HISTORY_CTE = LAB_OBS_CTE + r""",
hist AS (
  SELECT message_id, patient_id, ob_dt_cleaned, observation_dt, ob_value_noted,
         lag(ob_value_noted) OVER w AS prev_value_noted,
         lag(ob_dt_cleaned) OVER w AS prev_day
  FROM lab_obs
  WINDOW w AS (PARTITION BY patient_id ORDER BY ob_dt_cleaned, observation_dt, message_id, ob_value_noted)
),
recoveries AS (
  SELECT patient_id, message_id, ob_dt_cleaned, prev_day AS positive_day FROM hist
  WHERE patient_id IS NOT NULL AND ob_value_noted = 'Notdetected' AND prev_value_noted = 'Detected'
)"""

# medications: entry 0 of each parsable document.
MEDICATIONS_CTE = r"""
rx_docs AS (
  SELECT file_path, arrived_at,
         CASE WHEN json_valid(json_text) AND json_type(json_text) = 'OBJECT' THEN json_text END AS j
  FROM rx_documents
),
med_fields AS (
  SELECT file_path, arrived_at,
         json_extract_string(j, '$.id') AS id,
         json_extract_string(j, '$.entry[0].resource.medicationReference.display') AS resource_medicationReference_display,
         json_extract_string(j, '$.entry[0].resource.subject.reference') AS resource_subject_reference,
         json_extract_string(j, '$.entry[0].resource.requester.reference') AS resource_requester_reference,
         json_extract_string(j, '$.entry[0].resource.authoredOn') AS resource_authoredOn
  FROM rx_docs
),
medications AS (
  SELECT *, replace(substr(resource_authoredOn, 1, 10), '-', '') AS resource_authoredOn_dt,
         string_split(resource_subject_reference, '/')[2] AS patient_id
  FROM med_fields
)"""

# Every MedicationRequest entry of every parsable document.
REQUESTS_CTE = r"""
rq_docs AS (
  SELECT file_path, json_extract_string(json_text, '$.id') AS bundle_id,
         json_extract(json_text, '$.entry') AS entries
  FROM rx_documents WHERE json_valid(json_text) AND json_type(json_text) = 'OBJECT'
),
rq_entries AS (
  SELECT file_path, bundle_id, e.i - 1 AS entry_index, json_extract(entries, '$[' || (e.i - 1) || '].resource') AS r
  FROM rq_docs, LATERAL (SELECT unnest(range(1, CAST(coalesce(json_array_length(entries), 0) AS BIGINT) + 1)) AS i) e
  WHERE json_type(entries) = 'ARRAY'
),
requests AS (
  SELECT file_path, bundle_id, CAST(entry_index AS INTEGER) AS entry_index,
         json_extract_string(r, '$.id') AS request_id,
         coalesce(json_extract_string(r, '$.medicationReference.display'),
                  json_extract_string(r, '$.medicationCodeableConcept.text')) AS drug,
         json_extract_string(r, '$.subject.reference') AS subject_reference,
         json_extract_string(r, '$.requester.reference') AS requester_reference,
         json_extract_string(r, '$.authoredOn') AS authored_on,
         replace(substr(json_extract_string(r, '$.authoredOn'), 1, 10), '-', '') AS authored_day,
         string_split(json_extract_string(r, '$.subject.reference'), '/')[2] AS patient_id
  FROM rq_entries WHERE json_extract_string(r, '$.resourceType') = 'MedicationRequest'
)"""


def with_ctes(*ctes: str) -> str:
    """``WITH`` clause joining CTE texts."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
