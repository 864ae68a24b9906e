"""Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write results also take ``output_dir``. Rerunning a job with the same directory resumes
any incomplete work. If it is omitted, the job uses a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``_sql`` module with equivalent DuckDB reference queries. These favour
readability over scalability, and the tests validate job output against them.
"""
