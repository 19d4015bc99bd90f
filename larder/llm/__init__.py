"""Preparing text for training language models: filtering, deduplication, redaction, scoring, sharding and packing.

Each module holds one operator as functions from DataFrame to DataFrame, and a ``..._job(spark, root)`` that reads the
tables in folder ``root``, applies the operator with its production parameters and returns the whole result.
"""
