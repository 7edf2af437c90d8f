"""Spark jobs, one package per dataset. Each job takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables or reports also take ``out_dir``; see ``gapwright.sources.outputs``.
"""
