"""Operators that prepare text corpora for training language models, built on Spark DataFrames."""
