"""lendcast: demand forecasting for library lending, built on Spark.

A checkout feed is typed, cleaned and mirrored into day-partitioned tables,
summarised into a title catalog labelled with each title's checkouts in its
first six months, turned into features, and used to train, compare and apply
regression models that predict demand for upcoming titles.

Sub-packages:

* ``sources``   -- readers and writers (feed, day folders, TSV, tables)
* ``functions`` -- column expressions (parsing, dates, text, hashing)
* ``operators`` -- DataFrame-in, DataFrame-out building blocks
* ``ml``        -- encoders, regressors, evaluation, the saved demand model
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming versions of the ingest and refresh jobs
"""

__version__ = "0.1.0"
