"""End-to-end batch jobs. Each is a function ``job(spark, data_dir, ...)`` that returns its result.

``data_dir`` contains the input tables (``patients``, ``admissions``, ``predictions``, etc.). Jobs that write
tables accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
