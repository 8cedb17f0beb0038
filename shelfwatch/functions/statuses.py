"""HTTP status classification for page captures. A null status means the request got no response."""

from __future__ import annotations

from pyspark.sql import Column

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

# Status codes that the fetcher retries.
RETRYABLE_STATUSES = (
    400,
    401,
    403,
    404,
    406,
    408,
    429,
    451,
    500,
    502,
    503,
    504,
    522,
    524,
)


def failed(status: Column) -> Column:
    """Check whether the status is anything other than HTTP 200, including null. Never returns null."""
    return ~status.eqNullSafe(HTTP_OK)


def retryable(status: Column) -> Column:
    """Check whether the request should be retried. Never returns null."""
    return status.isNull() | status.isin(*RETRYABLE_STATUSES)
