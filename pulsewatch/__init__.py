"""pulsewatch: event-stream monitoring on Apache Spark.

Raw JSON events from a message topic are landed (bronze), validated and
deduplicated (silver), rolled up per minute (gold), graded for data quality,
scanned by two anomaly detectors (EWMA z-scores and per-series isolation
forests), scored against injected labels, and reconciled between a streaming
and a batch computation.  Every operator is a ``DataFrame -> DataFrame``
function; the same functions run in batch jobs and inside Structured
Streaming micro-batches.
"""

__version__ = "0.1.0"
