"""Ingest, decode, route and deliver logs from sharded record streams with Spark.

``functions``  column expressions: stream positions, payload formats, strict JSON, log timestamps
``operators``  DataFrame transformations: unbundle, decode, route, transform, batch, deliver
``analytics``  reports, metrics and models over records, logs and receipts
``sources``    fixed schemas and readers for tables and streams
``sinks``      output tables and batch delivery sinks
``plans``      end-to-end batch jobs, from an input directory to persisted results
``streaming``  the equivalent Structured Streaming jobs
``queries``    entry points that run each job and report on a directory of captured tables
``llm``        optional: filter, deduplicate, encode and pack text corpora for training
"""

__version__ = "0.2.0"
