"""Preparation of text and vector corpora for training language models.

Each module holds one operator with a general interface on DataFrames, and a job
``job(spark, data_dir)`` that applies it to a whole table of a data folder.
"""
