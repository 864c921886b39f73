"""Predefined queries. Each takes a SparkSession and the folder of the standard tables and returns a DataFrame."""
