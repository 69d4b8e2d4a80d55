"""Jobs and analyses, exposed as functions that take ``(spark, source_dir)`` and return a DataFrame.

Each query starts from the source tables. Queries that write tables or reports accept an ``output_dir``, which
defaults to a scratch directory that exists for the lifetime of the Spark application.
"""
