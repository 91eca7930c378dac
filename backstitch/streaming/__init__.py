"""Structured Streaming versions of the feed jobs."""

from backstitch.streaming.feed_stream import (
    StreamingMigration,
    buyer_row_counts,
    first_rows,
    quarantined,
    read_feed_stream,
    start_buyer_row_counts,
    start_first_rows,
    start_quarantine,
    start_unmatched_buyers,
    unmatched_buyers,
)

__all__ = [
    "StreamingMigration",
    "buyer_row_counts",
    "first_rows",
    "quarantined",
    "read_feed_stream",
    "start_buyer_row_counts",
    "start_first_rows",
    "start_quarantine",
    "start_unmatched_buyers",
    "unmatched_buyers",
]
