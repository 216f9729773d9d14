"""Classifiers built on Spark ML, and the experiments that compare them."""
