"""Schemas shared by every job, declared once.

The observation record has 14 columns: the city and day it describes, eleven
daily measures and a condition text.  The history service nests the same values
under ``forecast.forecastday[0]``; ``REPLY_FIELDS`` maps each reply field to its
observation column.
"""

from pyspark.sql import types as T

MEASURES = [
    "max_temp_c",
    "max_temp_f",
    "min_temp_c",
    "min_temp_f",
    "avg_temp_c",
    "avg_temp_f",
    "wind_mph",
    "wind_kph",
    "precipitation_mm",
    "precipitation_in",
    "humidity",
]

# Observation columns in record order.
OBSERVATION_COLUMNS = [
    "city",
    "date",
    "max_temp_c",
    "max_temp_f",
    "min_temp_c",
    "min_temp_f",
    "avg_temp_c",
    "avg_temp_f",
    "condition_text",
    "wind_mph",
    "wind_kph",
    "precipitation_mm",
    "precipitation_in",
    "humidity",
]

OBSERVATION = T.StructType(
    [
        T.StructField(name, T.StringType() if name in ("city", "condition_text") else
                      T.DateType() if name == "date" else T.DoubleType(), True)
        for name in OBSERVATION_COLUMNS
    ]
)

# Where a message stands in the order of arrival: the log's own number, if it has
# one, then broker time, partition and offset.  A broker's messages have no
# number; offsets order a single partition only.  Compared field by field, a
# missing one first.
ARRIVAL = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
    ]
)

# Reply field of the day object -> observation column.  The condition text sits
# one level deeper, at day.condition.text.
REPLY_FIELDS = {
    "maxtemp_c": "max_temp_c",
    "maxtemp_f": "max_temp_f",
    "mintemp_c": "min_temp_c",
    "mintemp_f": "min_temp_f",
    "avgtemp_c": "avg_temp_c",
    "avgtemp_f": "avg_temp_f",
    "maxwind_mph": "wind_mph",
    "maxwind_kph": "wind_kph",
    "totalprecip_mm": "precipitation_mm",
    "totalprecip_in": "precipitation_in",
    "avghumidity": "humidity",
}

DAY = T.StructType(
    [T.StructField(name, T.DoubleType(), True) for name in REPLY_FIELDS]
    + [T.StructField("condition", T.StructType([T.StructField("text", T.StringType(), True)]), True)]
)

FORECAST_DAY = T.StructType([T.StructField("date", T.StringType(), True), T.StructField("day", DAY, True)])

# The part of a reply's forecast that is read; everything else is skipped by the
# parser.  Days stay JSON text, so that each can be read on its own, and
# ``date`` stays text so that an invalid day can be told apart.
FORECAST = T.StructType([T.StructField("forecastday", T.ArrayType(T.StringType()), True)])

# Stored download cursors: next_date is YYYY-MM-DD text, as written by the
# cursor store and as found in older cursor tables.
CURSOR_TEXT = T.StructType(
    [
        T.StructField("city", T.StringType(), False),
        T.StructField("next_date", T.StringType(), True),
        T.StructField("saved_at", T.TimestampType(), False),
    ]
)

# Replies kept by a fetch, one row per planned (city, date).
REPLY_ROW = T.StructType(
    [
        T.StructField("city", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("days_back", T.IntegerType(), False),
        T.StructField("fetch_id", T.LongType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)
