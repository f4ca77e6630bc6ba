"""Operators for building language-model training corpora on Spark.

Each module holds one operator with a general interface over any table of
texts or vectors; ``queries`` applies them to a folder of corpus tables.
"""
