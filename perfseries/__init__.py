"""perfseries: server-performance analytics on Spark.

Turns AIX/Linux performance captures and Power Systems capacity-monitoring
documents into one long table of tagged time-series points, keeps that table
current through repeatable batch imports or Structured Streaming, and answers
the usual questions about it (per-series statistics, rankings, distinct
measurements and tag values, time-bucketed trends, per-host and templated
reports) as ordinary DataFrame operations.
"""

__version__ = "0.1.0"
