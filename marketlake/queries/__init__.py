"""Predefined queries for every job and study. Each takes a SparkSession and a landing folder, and returns a DataFrame.

Queries that write tables use a new scratch store, so the landing folder is never modified.
"""
