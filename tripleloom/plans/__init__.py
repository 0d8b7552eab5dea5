"""Built-in jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write files also take ``out_dir``. If it is omitted, they write to a new directory under
``spark.checkpoint.dir``.
"""
