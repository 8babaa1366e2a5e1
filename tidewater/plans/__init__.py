"""Named queries.  Each is a function ``(spark, data_dir, **params)`` that
reads the tables it needs from ``data_dir`` and returns a DataFrame."""
