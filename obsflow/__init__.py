"""obsflow: daily observations as Spark jobs.

Three jobs, each a set of DataFrame operators:

* incremental backfill (``obsflow.plans.backfill``): plan the days each city
  still needs, fetch them through a pluggable transport, flatten the replies
  into observation records, publish them as keyed JSON messages and advance
  the per-city download cursors;
* stream ingest (``obsflow.streaming.ingest``): parse the message log into an
  append-only archive and a last-write-wins table keyed by city and day;
* dashboard queries (``obsflow.plans.dashboard``): answer a table of dashboard
  requests (city and a range of row positions) with series, extremes and labels.
"""

__all__ = ["schema"]
