"""skyalerts: Spark jobs for streams of astronomical alerts.

Broker records (machine notices, human bulletins, gravitational-wave alerts,
fixed-width binary packets, XML and plain-text alerts, heartbeats) are landed
in a raw table, parsed into seven typed family tables, and rolled up into one
retrieval document per event.  Reports, quality checks, sky search and
cross-matching run on top of those tables.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark
built-ins, so the same code serves batch jobs and Structured Streaming.
"""

__version__ = "0.1.0"
