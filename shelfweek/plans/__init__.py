"""Runnable jobs.

Every job takes a SparkSession and the input table directory, and returns its result as a
DataFrame. Jobs that write tables put them under ``out_dir``, which defaults to a new subdirectory
of the cluster's shared directory. The ``.sql`` file next to a job is its plain SQL equivalent.
"""
