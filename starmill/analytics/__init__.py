"""Matching, mining, estimation and ML jobs. Each takes a SparkSession and an input directory."""
