"""Ready-to-run jobs over a directory of fleet tables.

Each job takes a Spark session and that directory and returns its result. Jobs that write tables
also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
