"""isotherm: weather-station temperature analytics on Spark.

Batch and Structured Streaming jobs over a readings topic (JSON messages)
and the saved replies of a station-catalog and daily-observation web API.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so the same code serves batch tables and streams.
"""

__version__ = "0.1.0"
