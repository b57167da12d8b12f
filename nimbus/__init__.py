"""nimbus: weather-observation analytics on Apache Spark.

The package rebuilds a small weather pipeline as Spark jobs: a city list is
validated and merged into a stored city table, current conditions are
collected per city and landed as raw JSON documents, documents are published
to a message topic, a Structured Streaming job flattens the topic into typed
readings, and batch reports summarise the readings.

Layout:

- ``nimbus.functions``  column expressions (time buckets, JSON decoding,
  condition labels, number parsing, distances);
- ``nimbus.sources``    readers and writers for the tables, CSV files and topic;
- ``nimbus.operators``  DataFrame -> DataFrame transformations;
- ``nimbus.streaming``  Structured Streaming jobs over the topic;
- ``nimbus.plans``      ready-to-run jobs taking ``(spark, root)`` where
  ``root`` is a folder holding the tables as ``<name>.parquet``.
"""

__version__ = "0.1.0"
