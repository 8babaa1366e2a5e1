"""tidewater: streaming ETL and analytics jobs built from Spark DataFrames.

The package reads message topics (Kafka, or topic dumps stored as tables),
decodes JSON and delimited records, enriches events from dimension tables,
aggregates over watermarked tumbling windows, replicates tables from change
feeds and loads keyed tables with replay-safe appends, upserts and deletes.

Subpackages:

* ``sources``   -- topic, change-feed and dimension readers
* ``functions`` -- column-level decoders, encoders and renderers
* ``operators`` -- reusable DataFrame operators (latest-by-key, lookups,
  ordered scans, sketches, generators, change-log reduction)
* ``streaming`` -- file topics, replay-safe sinks and streaming jobs
* ``plans``     -- the named queries, each a function of (spark, data_dir)
"""

__version__ = "0.1.0"
