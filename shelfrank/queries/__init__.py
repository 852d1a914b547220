"""Predefined queries, each taking a Spark session and a directory of input tables.

A query that writes tables does so in a new store under ``spark.checkpoint.dir`` and returns the data
it reads back. Most queries are paired with a naive reference implementation in DuckDB SQL; the tests
compare the two results.

Unless a query documents otherwise:

- Duplicate rows in the rating log are all counted, while redelivered feed events are deduplicated.
- A score is valid if it is finite, a timestamp if it falls in the years 1970 to 9999, and a vector if it
  has exactly 50 elements, all finite. Months are UTC, formatted as yyyyMM, and 0 for an invalid timestamp.
- Recommendations are returned as rows ``(id, rank, rid, r)``, where ``id`` is the user or product they
  are for, ``rid`` the recommended id and ``r`` its score. They are ranked from 1 by descending ``r``
  rounded to nine decimal places, with ties broken by ascending ``rid``.
"""
