"""Feed-page decoding rules as Spark expressions.

A landed page body is JSON whose ``airsResult`` field is itself a JSON string
``{"result": {"<section code>": [item, ...]}}``. Each layer is parsed once, and sections
and items are taken from it as values. Items become
string maps, which keeps a missing key apart from a key holding JSON null, and
keeps numbers as their text, so ``serviceTime`` given as a number or as a digit
string reads the same.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from issuepulse.functions.jsonfns import json_value, part, text_part

# Keys an item inside its slot must carry (their values may be null).
REQUIRED_KEYS = ["articleId", "title", "summary", "officeId"]

SLOT_MICROS = 10 * 60 * 1_000_000
MAX_MILLIS = 9_000_000_000_000_000

BASE_URL = "https://news.example.com/article/"


def decoded_body(body: Column) -> Column:
    """``struct<result, ok>``: the value of each section, and whether both layers are JSON."""
    inner = json_value(text_part(json_value(body), "$.airsResult"))
    return F.struct(part(inner, "$.result", "map<string, variant>").alias("result"), inner.isNotNull().alias("ok"))


def section_items(result: Column, code: Column) -> Column:
    """The item list under the page's section code; null when absent or not a list.

    An element that is not an object gives a null item.
    """
    items = part(F.try_element_at(result, code.cast("string")), "$", "array<variant>")
    return F.transform(items, _item)


def _item(value: Column) -> Column:
    item = part(value, "$", "map<string, string>")
    # Only a number may be negative: a minus sign in a string is not a digit.
    signed_text = F.try_element_at(item, F.lit("serviceTime")).startswith("-") & text_part(value, "$.serviceTime").isNotNull()
    return F.when(F.coalesce(signed_text, F.lit(False)),
                  F.map_filter(item, lambda k, v: k != "serviceTime")).otherwise(item)


def item_value(item: Column, key: str) -> Column:
    return F.try_element_at(item, F.lit(key))


def service_time_millis(item: Column) -> Column:
    """``serviceTime`` as epoch milliseconds when it is an integer, else null.

    Integers beyond the range of timestamps become its end, which is in no slot.
    """
    raw = item_value(item, "serviceTime")
    value = F.coalesce(raw.try_cast("long"), F.when(raw.startswith("-"), F.lit(-MAX_MILLIS)).otherwise(F.lit(MAX_MILLIS)))
    return F.when(raw.rlike(r"\A-?[0-9]+\z"), F.greatest(F.lit(-MAX_MILLIS), F.least(F.lit(MAX_MILLIS), value)))


def in_slot(millis: Column, scrap_time: Column) -> Column:
    """``scrap_time - 10 min < t <= scrap_time``, closed on the right."""
    end = F.unix_micros(scrap_time)
    t = millis * 1000
    return (t > end - F.lit(SLOT_MICROS)) & (t <= end)


def has_required_keys(item: Column) -> Column:
    result = F.lit(True)
    for key in REQUIRED_KEYS:
        result = result & F.map_contains_key(item, key)
    return F.coalesce(result, F.lit(False))


def bad_service_time(items: Column) -> Column:
    """Some item lacks a valid ``serviceTime``."""
    return F.exists(items, lambda i: service_time_millis(i).isNull())


def missing_field(items: Column, scrap_time: Column) -> Column:
    """Some item inside the slot lacks one of the required keys."""
    return F.exists(items, lambda i: F.coalesce(
        in_slot(service_time_millis(i), scrap_time) & ~has_required_keys(i), F.lit(False)))


def article_url(office_id: Column, article_id: Column, base_url: str = BASE_URL) -> Column:
    """``base_url + officeId + '/' + articleId``; a null part reads ``None``, as in stored rows."""
    none = F.lit("None")
    return F.concat(F.lit(base_url), F.coalesce(office_id, none), F.lit("/"), F.coalesce(article_id, none))
