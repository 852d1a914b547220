"""Date functions for epoch seconds. All use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# 9999-12-31 23:59:59 UTC. Later values are usually milliseconds sent as seconds.
LAST_SECOND = 253_402_300_799

# Sentinel month for ratings with a missing or invalid timestamp.
NO_MONTH = 0


def is_valid_timestamp(epoch_col: str) -> Column:
    """Return true if the epoch seconds fall within the years 1970 to 9999."""
    return F.col(epoch_col).between(0, LAST_SECOND)


def year_month_sql(epoch_col: str) -> str:
    """Build the SQL expression for ``year_month``, shared by the column function and the SQL function."""
    date_sql = f"date_from_unix_date(CAST({epoch_col} DIV {SECONDS_PER_DAY} AS INT))"
    return f"IF({epoch_col} >= 0 AND {epoch_col} <= {LAST_SECOND}, year({date_sql}) * 100 + month({date_sql}), {NO_MONTH})"


def year_month(epoch_col: str) -> Column:
    """Return the month as a yyyyMM integer, or ``NO_MONTH`` for a null or invalid timestamp."""
    return F.expr(year_month_sql(epoch_col))


def next_month(year_month_col: str) -> Column:
    """Add one month to a yyyyMM integer."""
    month = F.col(year_month_col)
    return F.when(month % 100 == 12, month - 11 + 100).otherwise(month + 1)


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )
