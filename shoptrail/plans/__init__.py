"""Batch jobs and reports, organized by domain.

Each has up to three entry points:

- a DataFrame transformation, which holds the logic and exposes the parameters;
- for jobs that write output, ``run_..._job(spark, settings)``, which the CLI calls;
- a query ``name(spark, data_dir)``, which runs it on the datasets in a data directory, writes any
  output to a new directory under ``spark.checkpoint.dir``, and returns the result.
"""
