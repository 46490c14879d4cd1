"""Ready-made jobs. Each job takes ``(spark, base_dir)`` plus parameters, reads the tables it
needs from ``base_dir`` and returns a lazy DataFrame. Reference SQL for DuckDB, used by the
tests to check a job, sits beside the job as a module constant named ``<JOB>_SQL``.
"""
