"""Operators that prepare text corpora for training language models.

Every operator is a function from DataFrames to a DataFrame. Work inside tasks runs
on Arrow batches with numpy; partitioning, shuffles, joins and aggregates are Spark's.
Intermediate tables go below the shared folder named by ``spark.checkpoint.dir``.
"""
