"""Readers for the raw inputs: topic tables, log lines and landed partitions."""
