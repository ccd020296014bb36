"""Streaming versions of the results: airport rows, runway rows or delivered
feed lines arrive continuously and the published tables stay current.

All four jobs are Structured Streaming queries with a checkpoint in the
shared checkpoint folder, and every sink write is idempotent per micro-batch
(``foreachBatch`` replacing a table version or a partition), so a query
stopped at any point and restarted ends exactly as one uninterrupted run:
no row is lost or counted twice.

The job functions run a query until everything available is processed
(``availableNow``) and return the maintained table.  The checkpoint and the
sink folders are keyed by the source path, so running a job again on the
same input resumes from its checkpoint instead of recounting.
"""

from aerotally.streaming.jobs import (
    stream_airport_counts,
    stream_country_rankings,
    stream_feed_ingest,
    stream_runway_extremes,
)

__all__ = [
    "stream_airport_counts",
    "stream_country_rankings",
    "stream_feed_ingest",
    "stream_runway_extremes",
]
