"""End-to-end jobs: each takes a SparkSession and a data folder and returns a DataFrame.

A data folder holds the Parquet tables ``checkout_feed``, ``feed_updates``,
``new_releases``, ``mirror_index`` and ``bucket_objects``. Jobs that write
tables put them in a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote.
"""
