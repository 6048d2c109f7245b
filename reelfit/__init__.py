"""reelfit: rating analytics and sequential additive-effect models on Spark.

The package reads rating logs and film catalogues (typed Parquet tables, raw
``::``-delimited line deliveries or zip archives), profiles and audits them,
draws reproducible stratified train/test/validation splits with cold-start
repair, fits a sequence of additive effects (global mean, item, user, release
year, title spaces, genre separators, title length, whole genre string), and
scores and compares the resulting models by RMSE.  Every step is a DataFrame
transformation that Spark plans and runs in parallel.

Layout:

* ``sources``    readers for typed tables, delimited lines and zip archives, and sinks
* ``functions``  column expressions (title/genre features, clamping, RMSE)
* ``operators``  DataFrame-to-DataFrame building blocks (joins, splits, effects, profiles)
* ``plans``      named jobs that read a data folder and return a result DataFrame
* ``streaming``  Structured Streaming jobs with durable progress
"""

__version__ = "0.1.0"
