"""Whole jobs.

Each ``name(spark, folder)`` function reads the tables it needs from a folder of parquet
tables and returns the result as a lazy DataFrame; ``run_*`` functions read raw files and
write the job's output files.
"""
