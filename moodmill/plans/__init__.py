"""Predefined jobs. Each takes a SparkSession and the input data directory, and returns its result.

Each ``x_sql`` module holds the DuckDB SQL reference queries used to test the results of module ``x``.
"""
