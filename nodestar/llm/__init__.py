"""Operators that prepare text for training language models.

Every operator takes DataFrames and parameters and returns a DataFrame; the
function named for its job, taking ``(spark, root)``, applies it to a folder of
tables. Nothing outside this package depends on it.
"""
