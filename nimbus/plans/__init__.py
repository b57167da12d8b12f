"""Ready-to-run jobs.

Every job takes ``(spark, root, ...)`` where ``root`` is the folder holding
the stored tables as ``<name>.parquet`` and returns a DataFrame. Jobs that
write create a fresh folder below the cluster's shared folder
(``spark.checkpoint.dir``) and return what they read back from it.
"""
