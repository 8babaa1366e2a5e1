"""Column-level functions: decoders, encoders, parsers and renderers.

Everything here maps Columns to Columns with built-in Spark expressions, so
the work stays inside whole-stage generated code on the executors.
"""
