"""Operators that prepare text corpora for training language models.

Each module holds one operator as plain functions from DataFrames to a
DataFrame; ``jobs`` binds them to a folder of tables.
"""
