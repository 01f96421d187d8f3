"""eventlens: event-stream and application-log analytics on Apache Spark.

The library turns raw topic records (orders, case reports, country messages),
keyed change streams and application log lines into the tables an operations
team serves: per-product window revenue, per-city risk documents, per-area log
statistics, running totals and alerts.  Every job is a Spark DataFrame plan;
the stateful ones also have Structured Streaming forms that survive restarts.

Sub-packages:

* ``sources``   - readers for topic tables, log lines and landed partitions.
* ``functions`` - column expressions: JSON decoding, time parsing, log fields,
  risk levels, product names.
* ``operators`` - DataFrame -> DataFrame operators: keyed prefix scans, running
  totals, windows and lateness, rule enrichment, skyline, alerts, buffering.
* ``sinks``     - writers: versioned file tables with upserts, hourly landing,
  partition refresh, JDBC and Kafka.
* ``streaming`` - Structured Streaming jobs and stateful processors.
* ``plans``     - end-to-end jobs over a folder of input tables.
"""

__version__ = "0.1.0"
