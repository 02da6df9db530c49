"""Preparation of text corpora for training language models.

Each module holds one operation as functions from DataFrame to DataFrame,
and a thin job taking ``(spark, data_dir)`` that applies it to a whole table.
Nothing else in the library imports this package.
"""
