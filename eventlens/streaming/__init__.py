"""Structured Streaming forms of the jobs.

Every streaming job takes a streaming DataFrame (a Kafka topic in production,
a folder of Parquet files in tests), keeps its progress in a checkpoint folder
and writes through a sink that tolerates a micro-batch being delivered twice.
``run_available`` drives a query over everything currently available and
stops, which is how scheduled jobs and tests run them.
"""
