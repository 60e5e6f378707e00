"""tidemark: event-stream analytics on Spark SQL and Structured Streaming.

Keyed running aggregates, time / session / count windows, watermarks and
late-data handling, stateful alerts, event-sequence detection, payment
reconciliation and user-defined functions, written as plain
``DataFrame -> DataFrame`` operators that run on stored tables and, where the
semantics allow, on live streams.
"""

__version__ = "0.1.0"
