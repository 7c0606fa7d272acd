"""Spark jobs for change-event analytics.

A recent-changes feed arrives as JSON records on a message topic (or as
captured server-sent-event text).  This package parses those records into
typed columns, attaches entity labels, stores the result incrementally and
computes sliding-window counts and reports from it.  Every step is a
DataFrame transformation, so the same code runs as a batch job or inside a
Structured Streaming query.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
