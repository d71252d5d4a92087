"""Preparing text corpora for language-model training.

Every module holds one operator (a function from DataFrames to a DataFrame)
and, where it stands alone as a job, a function of ``(spark, tables_dir)``
that applies it to the ``documents`` or ``conversations`` table.
"""
