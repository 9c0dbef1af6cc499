"""Applicant feature engineering and loan default scoring from lending histories, built on Apache Spark."""

__version__ = "0.2.0"
