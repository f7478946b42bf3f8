"""Batch plans, organised into one package per domain.

Each module defines DataFrame transformations, followed by entry points that take
``(spark, data_dir)`` and apply them to a directory of tables. Each entry point has a ``.sql`` file
of the same name with an equivalent reference query; the tests check that their results match.
"""
