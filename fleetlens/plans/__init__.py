"""Queries and jobs: each query is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is the folder holding the landed fleet tables as Parquet. Jobs that
also write tables take their output folder from the session (see
``fleetlens.session.output_dir``).
"""
