"""End-to-end jobs.  Each public ``(spark, root)`` function reads the input
tables under ``root`` and returns the job's result as a DataFrame."""
