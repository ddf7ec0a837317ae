"""Predefined queries and jobs that run against an input directory.

Each takes a SparkSession and the directory and returns a DataFrame. Jobs that write tables create
a new warehouse under the cluster's shared working directory and return the data they wrote.
"""
