"""Classifying and reading history-service replies, as column expressions.

A reply is a call's HTTP status and its JSON body.  Three tests decide what a
backfill does with it:

* success: status 2xx and a body that is a JSON object with at least one key;
  a success moves the city's cursor;
* forecast: the body object has the key ``forecast`` (exact case);
* usable: a success with a forecast whose ``forecastday`` list has a first
  element; only a usable reply becomes an observation record.

A body is parsed once, into a map of its top-level keys to their raw values.
Only the value of ``forecast`` is looked into further.  Callers should project
``top_level`` once and filter on the result, so that the parse is not repeated
inside a filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow import schema
from obsflow.functions.dates import parse_day

FAILED = "failed"
EMPTY = "empty"
NO_DAY = "no_day"


def status_ok(status: Column) -> Column:
    return F.coalesce(status.between(200, 299), F.lit(False))


def top_level(body: Column) -> Column:
    """A JSON object's top-level keys and raw values; null for null, invalid JSON or non-objects.

    Spark reads the first value of a text and ignores what follows.  Inside
    brackets, text after the object makes the array invalid or longer.
    """
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    alone = F.filter(F.array(values), lambda found: F.size(found) == 1)  # names the parse once, so that it runs once
    return F.get(F.get(alone, 0), 0)


def has_keys(top: Column) -> Column:
    return F.coalesce(F.size(top) > 0, F.lit(False))


def has_forecast(top: Column) -> Column:
    return F.coalesce(F.map_contains_key(top, "forecast"), F.lit(False))


def forecast_days(top: Column) -> Column:
    """The forecast's days, each as JSON text, so that one can be read without the others."""
    return F.from_json(F.element_at(top, "forecast"), schema.FORECAST)["forecastday"]


def is_success(status: Column, top: Column) -> Column:
    return status_ok(status) & has_keys(top)


def is_usable(status: Column, top: Column, days: Column) -> Column:
    return is_success(status, top) & F.coalesce(F.size(days) > 0, F.lit(False))


def failure_reason(status: Column, top: Column, days: Column) -> Column:
    """Why a reply gives no record: 'failed', 'empty', 'no_day'; null when usable."""
    return (
        F.when(~status_ok(status), F.lit(FAILED))
        .when(~has_keys(top), F.lit(EMPTY))
        .when(~is_usable(status, top, days), F.lit(NO_DAY))
    )


def observation_fields(days: Column) -> list[Column]:
    """The first forecast day as ``date`` and the 12 value columns.

    Integers widen to double; a missing or non-numeric measure is null.  The
    day's ``date`` must be valid ``YYYY-MM-DD`` text, else it is null.
    """
    first = F.from_json(F.get(days, 0), schema.FORECAST_DAY)
    day = first["day"]
    cols = {"date": parse_day(first["date"])}
    for field, name in schema.REPLY_FIELDS.items():
        cols[name] = F.when(F.abs(day[field]) < float("inf"), day[field])  # texts such as "NaN" are no measures
    cols["condition_text"] = day["condition"]["text"]
    order = [c for c in schema.OBSERVATION_COLUMNS if c != "city"]
    return [cols[name].alias(name) for name in order]
