"""Batch jobs for the shop's tables, composed from the operators.

Each job takes ``(spark, data_dir)`` and returns its result. Jobs that write output also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. A job writes only
to its own subdirectories and leaves the rest of ``output_dir`` untouched.
"""
