"""SQL fragments shared by the DuckDB reference queries."""

VALID_TIME_CONDITION = "rated_at BETWEEN 0 AND 253402300799"

YEAR_MONTH = f"""
CASE WHEN {VALID_TIME_CONDITION} THEN CAST(strftime(make_timestamp(rated_at * 1000000), '%Y%m') AS INTEGER) ELSE 0 END
"""

FINITE_SCORE = "CASE WHEN isfinite(score) THEN score END"

EVENTS = "(SELECT DISTINCT * FROM rating_feed)"

LOG_AND_EVENTS = f"""(
SELECT user_id, product_id, score, rated_at FROM ratings
UNION ALL SELECT user_id, product_id, score, rated_at FROM {EVENTS}
)"""

CATALOG_IDS = "(SELECT DISTINCT product_id FROM products)"

_VALID_VECTORS = """(
FROM (SELECT * REPLACE ([x FOR x IN features IF isfinite(x)] AS features) FROM {} WHERE len(features) = 50)
WHERE len(features) = 50
)"""
USER_VECTORS = _VALID_VECTORS.format("user_vectors")
PRODUCT_VECTORS = _VALID_VECTORS.format("product_vectors")


def trim_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing characters in the range U+0000 to U+0020 from ``expr``."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def top_k_sql(
    scores_sql: str, id_column: str, k: int | None = None, extra: str = ""
) -> str:
    """Build SQL that ranks the ``(id_column, rid, r)`` rows of ``scores_sql`` per id, keeping the top ``k`` if given."""
    return f"""
SELECT {id_column}, CAST(place AS INTEGER) AS rank, rid, r {extra}
FROM (SELECT *, row_number() OVER (PARTITION BY {id_column} ORDER BY round(r, 9) DESC, rid) AS place FROM ({scores_sql}))
{f"WHERE place <= {k}" if k else ""}
"""
