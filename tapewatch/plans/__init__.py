"""Batch jobs, one module per domain.

Each module first defines its job logic for arbitrary DataFrames and directories. The ``(spark, data_dir)`` entry
points that follow run the job on the standard tables in ``data_dir`` and return the result. They write to
named subdirectories of ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
