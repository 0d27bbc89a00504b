"""Typed reading of JSON event objects.

``from_json`` with a string field turns a JSON number or object into its
text. Events are instead read with every field as VARIANT, and a field is
kept only when its JSON type matches the declared one, so a wrong-typed value
gives null for that field alone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitae.functions._col import as_col
from vitae.schemas import ARRAY_FIELDS, JOBS, RAW_EVENT_FIELDS, STRING_FIELDS

# from_json schema reading each top-level event key as a VARIANT.
VARIANT_EVENT_DDL = ", ".join(f"`{f}` VARIANT" for f in RAW_EVENT_FIELDS)


def single_json(text) -> Column:
    """The VARIANT of a text that is exactly one valid JSON value, else null.

    The text is parsed as the first of two array elements. Anything after its
    value, or a second value, moves the marker from the second place.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), as_col(text), F.lit(',"~end"]')))
    second = F.try_variant_get(pair, "$[1]", "string")
    alone = second.eqNullSafe(F.lit("~end")) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def is_json_object(c) -> Column:
    """True when the text is a valid JSON object; false for null or other JSON."""
    return F.coalesce(json_type(single_json(c)).startswith("OBJECT"), F.lit(False))


def json_type(v) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, OBJECT<...>, ARRAY<...>, VOID."""
    return F.schema_of_variant(as_col(v))


def typed_field(v, name: str) -> Column:
    """Read one event field from its VARIANT value with the declared type."""
    v = as_col(v)
    kind = json_type(v)
    if name in STRING_FIELDS:
        return F.when(kind == "STRING", F.variant_get(v, "$", "string"))
    elements = F.when(kind.startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))
    if name in ARRAY_FIELDS:
        return F.transform(elements, _text)
    return F.transform(elements, _job)


def _text(v) -> Column:
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _job(v) -> Column:
    fields = [_text(F.try_variant_get(v, f"$.{f.name}", "variant")).alias(f.name) for f in JOBS.elementType.fields]
    return F.when(json_type(v).startswith("OBJECT"), F.struct(*fields))


def variant_fields(text) -> Column:
    """Struct of the ten event keys of a JSON object text, each as VARIANT."""
    return F.from_json(as_col(text), VARIANT_EVENT_DDL)


def typed_event_columns(parsed) -> list[Column]:
    """The ten typed event columns from a struct made by :func:`variant_fields`."""
    parsed = as_col(parsed)
    return [typed_field(parsed[f], f).alias(f) for f in RAW_EVENT_FIELDS]
