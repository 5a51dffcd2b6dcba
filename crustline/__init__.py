"""crustline: batch and streaming sales analytics for a pizza chain, built on Spark.

The library turns the raw inputs of a sales reporting system (delivered CSV
files, an ingredients JSON file, a categories table in a relational database
and earlier staged Parquet batches) into enriched sales, revenue summaries and
answers to business questions.  Every operator takes and returns lazy Spark
DataFrames so that Catalyst plans the work; only readers, writers and jobs run
actions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
