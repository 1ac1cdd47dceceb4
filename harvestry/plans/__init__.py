"""End-to-end batch jobs.

Each job takes a SparkSession and the folder holding the crawl tables
(``<folder>/<table>.parquet``), runs its operators, performs its writes below
the session's shared folder (``spark.checkpoint.dir``) and returns the result
as a DataFrame.  Keyword arguments carry the job's parameters.

Files ``<job>.sql`` next to these modules state, in DuckDB SQL over the tables
registered as views under their names (session time zone UTC), what several
jobs return; the test suite compares each job with its file.
"""
