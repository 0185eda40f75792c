"""Predefined queries over a directory of capture tables, each a function of ``(spark, data_dir)``.

They run the library's operators and jobs on the tables in ``sources.tables``, with example parameters. Queries
that write output use a new directory under ``spark.checkpoint.dir``, and those that post use a transport
that records the requests instead of sending them.
"""
