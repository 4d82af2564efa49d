"""Operators that prepare text documents for training language models.

Every operator takes a DataFrame of documents (an id column and a text column,
named by parameters) and returns a DataFrame. Each module also holds a job
function ``(spark, folder) -> DataFrame`` that applies its operator to the
``documents`` table of a folder.
"""
