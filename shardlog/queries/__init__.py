"""Entry points for all jobs and reports, each with the signature ``(spark, data_dir)``.

``data_dir`` contains captured tables as ``<name>.parquet``; see ``shardlog.sources.tables``. Results
have only scalar columns, with binary values represented by their length and MD5. Jobs that persist output
write to a new directory under ``spark.checkpoint.dir`` and return the data read back from it. Streaming jobs
replay their input table and are stopped and restarted midway.
"""
