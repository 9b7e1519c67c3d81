"""Measures as dashboard text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_DATA = "No data available"

# Dashboard label texts: (prefix, unit) for each statistic.  Each label ends
# in a space and a tab.
LABELS = {
    "max_temp": ("Maximum Temperature: ", "°C \t"),
    "min_temp": ("Minimum Temperature: ", "°C \t"),
    "max_humidity": ("Maximum Humidity: ", "% \t"),
    "min_humidity": ("Minimum Humidity: ", "% \t"),
    "max_wind": ("Maximum Wind Speed: ", " kph \t"),
    "min_wind": ("Minimum Wind Speed: ", " kph \t"),
}

# Chart titles, followed by the city name.
TITLES = {
    "temperature": "Average Temperature Over Time - ",
    "humidity": "Humidity Over Time - ",
    "wind": "Wind Speed Over Time - ",
}


def clean(value: Column) -> Column:
    """NaN as null, so that it neither wins a maximum nor counts as a value."""
    return F.when(~F.isnan(value), value)


def stringify(value: Column) -> Column:
    """A measure as text; null and NaN read ``nan``."""
    return F.when(value.isNull() | F.isnan(value), F.lit("nan")).otherwise(value.cast("string"))


def label(kind: str, value: Column) -> Column:
    prefix, unit = LABELS[kind]
    return F.concat(F.lit(prefix), stringify(value), F.lit(unit))


def title(kind: str, city: Column) -> Column:
    return F.concat(F.lit(TITLES[kind]), city)
