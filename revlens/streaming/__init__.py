"""Structured Streaming ingest of landed logins and API responses."""
from revlens.streaming.logins import login_activity_current, start_login_activity_stream
from revlens.streaming.vendors import start_vendor_feed_stream, vendor_feeds_current

__all__ = [
    "login_activity_current",
    "start_login_activity_stream",
    "start_vendor_feed_stream",
    "vendor_feeds_current",
]
