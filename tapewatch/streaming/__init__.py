"""Structured Streaming jobs.

Each ``start_*`` function starts a query that resumes from its checkpoint. Functions that take
``(spark, data_dir)`` process a standard table as the stream's backlog and return the final result.
"""
