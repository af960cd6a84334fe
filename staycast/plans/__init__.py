"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write tables also take ``output_dir``, which defaults to a new temporary directory. If a job can be
expressed in SQL, ``sql/<job>.sql`` contains the reference query that the tests compare its output against.
"""
