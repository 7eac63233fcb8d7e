"""Batch jobs. Each takes a Spark session and a directory of extracts, and returns its result as a DataFrame.

Jobs that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory has the equivalent SQL query for each job with an exact result.
"""
