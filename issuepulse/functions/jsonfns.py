"""Strict reading of JSON texts as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_value(text: Column) -> Column:
    """``text`` as a variant if it is exactly one JSON value, else null.

    Spark's parser ignores what follows a value. A text with a rest can close a list or an
    object around it early, but not both, so it has to be valid inside either. Repeated
    keys are valid; the last one counts.
    """
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(in_list.isNotNull(), F.try_variant_get(in_object, "$.value", "variant"))


def part(value: Column, path: str, kind: str) -> Column:
    """The part of a variant at ``path`` as type ``kind``; null if absent or of another kind."""
    return F.try_variant_get(value, path, kind)


def text_part(value: Column, path: str) -> Column:
    """The string at ``path``; null for any other kind of value, which ``part`` would write out."""
    found = part(value, path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", part(found, "$", "string"))
