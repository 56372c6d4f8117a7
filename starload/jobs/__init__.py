"""Runnable jobs: each takes a SparkSession and the folder of source tables.

Jobs that publish tables write them to a fresh table store under the
session's shared folder (``spark.checkpoint.dir``) and return the published
result, read back from the store.
"""
