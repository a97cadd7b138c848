"""Claims fraud analytics on Spark.

The package cleans raw health-insurance claim records, joins them to
patients and provider labels, builds one feature row per billing provider,
prepares those rows for a boosted-tree fraud classifier, trains, evaluates
and explains it, and serves the results as tables. Every step is a
DataFrame transformation or a ``pyspark.ml`` stage, so the same code runs
on a laptop and on a cluster.

Layout:

* ``sources``    readers and writers (raw tables, CSV, Parquet, catalogues)
* ``functions``  column expressions shared by the operators
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      named jobs that read a data folder and compose operators
* ``streaming``  Structured Streaming versions of the ingestion jobs
"""

__version__ = "0.3.0"
