"""Operators that turn a raw document crawl into language-model training data.

Each module holds one operator with its own general interface and a ``*_job``
function ``(spark, base_dir) -> DataFrame`` that applies it to the stored
tables.  Nothing else in the library imports this package.
"""
