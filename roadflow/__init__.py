"""roadflow: road-sensor analytics on Spark DataFrames and Structured Streaming.

The package decodes binary sensor feeds, keeps healthy readings, locates them
against a versioned sensor inventory, keeps a rolling average speed per sensor
over stored tables and live streams, answers street-corridor questions in bulk
and publishes results as tables, JSON or database rows.

Layout:
    sources/    table, feed, JDBC and stream readers and writers
    functions/  column expressions (payload decoding, time text, geometry, JSON)
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole jobs: read the tables from a folder and run one question
    streaming/  Structured Streaming versions of the live jobs
"""

__version__ = "0.1.0"
