"""emporia: Spark jobs that turn marketplace extracts into a Parquet lake and analytics tables.

The package is a set of functions over a caller's ``SparkSession`` and DataFrames.  It never
starts or stops a session.  ``sources`` holds readers and writers, ``functions`` column
expressions, ``operators`` reusable DataFrame operators, ``plans`` the jobs and queries, and
``streaming`` the Structured Streaming jobs over status sightings.
"""

__all__ = ["specs"]
