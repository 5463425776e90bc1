"""FHIR document schema and column expressions for prescriptions.

Documents are parsed with one declared, narrow schema instead of inference:
inference costs a full extra pass over the data, and fields that change shape
between documents (``category`` is a list in some and an object in others)
would mark whole documents corrupt. Only the paths the jobs read are declared,
so nothing else is materialised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEDICATION_REQUEST_SCHEMA = T.StructType([
    T.StructField("resourceType", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("medicationReference", T.StructType([T.StructField("display", T.StringType())])),
    T.StructField("medicationCodeableConcept", T.StructType([
        T.StructField("text", T.StringType()),
        T.StructField("coding", T.ArrayType(T.StructType([T.StructField("display", T.StringType())]))),
    ])),
    T.StructField("subject", T.StructType([T.StructField("reference", T.StringType())])),
    T.StructField("requester", T.StructType([T.StructField("reference", T.StringType())])),
    T.StructField("authoredOn", T.StringType()),
])

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("resourceType", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("entry", T.ArrayType(T.StructType([
        T.StructField("resource", MEDICATION_REQUEST_SCHEMA),
    ]))),
])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_document(json_text: Column | str) -> Column:
    """Parse one JSON document with ``DOCUMENT_SCHEMA``.

    Text that is not a complete JSON object (truncated files, arrays, empty
    text) gives NULL. ``from_json`` alone would return the fields it managed to
    read before a truncation, so the text is checked first.
    """
    text = _col(json_text)
    return F.when(is_json_object(text), F.from_json(text, DOCUMENT_SCHEMA))


def is_json_object(json_text: Column | str) -> Column:
    """True when the text is one complete JSON object and nothing else.

    Spark's JSON functions stop after the first value and accept single quotes.
    So the object is parsed strictly, and must still be the only element of a
    list and the only value of an object when it is put inside one.
    """
    text = _col(json_text)
    strict = F.from_json(text, "_corrupt_record string", {"allowSingleQuotes": "false"})["_corrupt_record"].isNull()
    in_list = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}")))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & in_list & in_object & strict, F.lit(False))


def authored_day(authored_on: Column | str) -> Column:
    """First 10 characters with every ``-`` removed; no parsing, no zone shift."""
    return F.replace(F.substring(_col(authored_on), 1, 10), F.lit("-"), F.lit(""))


def patient_key(subject_reference: Column | str) -> Column:
    """Second ``/`` piece of a reference; NULL when it has no ``/``."""
    return F.get(F.split(_col(subject_reference), "/"), 1)


def drug_name(resource: Column) -> Column:
    """Drug of a MedicationRequest: the reference's display, else the coded text."""
    return F.coalesce(
        resource.getField("medicationReference").getField("display"),
        resource.getField("medicationCodeableConcept").getField("text"),
    )


def trimmed_drug(drug: Column | str) -> Column:
    """Drug name trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(_col(drug), r"^\s+|\s+$", ""))


def normalized_drug(drug: Column | str) -> Column:
    """``trimmed_drug``, or NULL when nothing is left."""
    return F.nullif(trimmed_drug(drug), F.lit(""))
