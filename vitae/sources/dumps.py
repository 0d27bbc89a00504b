"""Export files holding one JSON array of raw events each.

A file is readable when its body, after an optional leading byte-order mark
and surrounding white space, is exactly one JSON array. Each array element
that is a JSON object becomes one typed event row; unreadable files are
listed in a quarantine frame instead of failing the job. Files are parsed
in parallel, one row per file, so no file passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitae.functions.json import json_type, single_json, typed_field
from vitae.schemas import RAW_EVENT_FIELDS

# Leading byte-order mark, then JSON white space at either end.
_EDGES = r"^\x{FEFF}?[ \t\r\n]+|^\x{FEFF}|[ \t\r\n]+$"


def _array_elements(dumps: DataFrame) -> DataFrame:
    body = F.regexp_replace("body", _EDGES, "")
    value = single_json(body)
    # A valid JSON text is an array if it starts like one; naming its whole type would read every event.
    elements = F.when(body.startswith("["), F.try_variant_get(value, "$", "array<variant>"))
    return dumps.select("file_name", elements.alias("_elements"))


def scan_dumps(dumps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, quarantine): typed event rows with ``(file_name, pos)``, and unreadable files."""
    parsed = _array_elements(dumps)
    quarantine = parsed.filter(F.col("_elements").isNull()).select("file_name")
    elements = parsed.filter(F.col("_elements").isNotNull()).select(
        "file_name", F.posexplode("_elements").alias("pos", "_e")
    )
    objects = elements.filter(json_type("_e").startswith("OBJECT"))
    fields = [typed_field(F.variant_get("_e", f"$.{f}", "variant"), f).alias(f) for f in RAW_EVENT_FIELDS]
    events = objects.select("file_name", F.col("pos").cast("int").alias("pos"), *fields)
    return events, quarantine


def json_array_scan(dumps: DataFrame) -> DataFrame:
    return scan_dumps(dumps)[0]


def dump_events(dumps: DataFrame) -> DataFrame:
    """Export events ordered by their place in the export: ``event_seq = (file_name, pos)``."""
    events, _ = scan_dumps(dumps)
    return events.select(F.struct("file_name", "pos").alias("event_seq"), *RAW_EVENT_FIELDS)
