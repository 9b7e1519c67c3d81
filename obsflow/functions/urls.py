"""Request addresses of the history service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow.functions.dates import as_column, day_text


def history_url(base: str, city, day) -> Column:
    """``base?q=<city>&dt=<YYYY-MM-DD>``.

    The city is form-encoded as UTF-8: letters, digits and ``*-._`` stay, a
    space becomes ``+`` and every other byte ``%XX`` in upper-case hex.  The
    access key is never part of a column; a transport adds it when it sends.
    """
    return F.concat(
        F.lit(f"{base}?q="),
        F.url_encode(as_column(city)),
        F.lit("&dt="),
        day_text(day),
    )
