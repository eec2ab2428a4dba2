"""Runnable jobs.

A job is a function of `(spark, data_dir)` that reads the input tables in `data_dir` and returns a DataFrame.
Jobs that write output also take `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Rerunning a job with the same `output_dir` overwrites its output, unless the job is documented as resumable.
"""
