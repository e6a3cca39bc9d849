"""Predefined queries that run each job against a directory of source tables.

Each query takes ``(spark, data_dir)``, where ``data_dir`` contains the tables in
``schemas.SOURCE_TABLES`` as ``<name>.parquet``, and returns a DataFrame. Queries that
write artefacts also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir`` that exists for the lifetime of the application.
"""
