"""Predefined jobs that run on a directory of raw tables, with one package per domain.

Every job is a function ``(spark, data_dir, *, parameters...)`` in its package's ``jobs`` module and
returns a DataFrame. A job that writes output takes ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. If a job's result can be expressed in SQL, the equivalent query is in
a ``.sql`` file next to the job (see ``statements``).
"""
