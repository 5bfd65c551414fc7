"""Named queries over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A plan only passes the dataset's tables to an operator or a job. Any job output is written to a new
workspace in scratch storage; call the job directly to choose the output location.
"""
