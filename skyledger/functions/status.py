"""HTTP status helpers for the response and probe tables, where a null status means a timeout."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

THROTTLED = 429


def is_success(status_col: str = "status") -> Column:
    """Check whether `status_col` holds a 2xx status code. Never returns null."""
    return expr(f"{status_col} IS NOT NULL AND {status_col} BETWEEN 200 AND 299")
