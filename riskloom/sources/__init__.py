"""Readers for the lending tables and writers for job outputs."""
