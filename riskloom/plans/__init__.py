"""Batch jobs for the lending domain. Each takes a SparkSession and the directory of input tables."""
