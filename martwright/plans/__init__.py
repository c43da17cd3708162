"""Data marts and the transformations used to build them.

Transformations take an `Extract` or a DataFrame; those named `with_...` add columns. Functions that
take `(spark, source_dir)` are jobs, and return either one transformation's output or a full mart.
"""
