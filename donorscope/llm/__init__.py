"""Operators that prepare text and vectors for training language models.

Every operator reads only the columns it names and ignores all others, so
tables may carry any extra columns. Operators take DataFrames; the functions
of ``(spark, data_dir)`` beside them apply an operator to a table of a folder.
"""
