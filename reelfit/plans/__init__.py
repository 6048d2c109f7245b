"""Named jobs.  Each takes a SparkSession and a data folder and returns a DataFrame.

The data folder holds one Parquet table per name (``ratings``, ``movies``,
``rating_lines``, ``movie_lines``, ``archives``).  Jobs that write tables do so
in a fresh run folder below the session's shared folder.
"""
