"""Corpus operators for preparing language-model training data.

Each module holds one operator with its own general interface, and beside it a
function of ``(spark, data_dir)`` that applies the operator to a whole table.
"""
