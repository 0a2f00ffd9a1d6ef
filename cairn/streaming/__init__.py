"""Structured Streaming versions of the batch jobs.

Each job keeps an aggregate up to date while rows arrive. Aggregation state lives in Spark's
state store under the query's checkpoint location, so a restarted query resumes from saved
progress without losing or double-counting rows.
"""
