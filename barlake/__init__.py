"""Batch and streaming lakehouse jobs for one-minute market price bars on Apache Spark.

Raw bar snapshots land as JSON objects in a bronze layer, are deduplicated and typed into a
day-partitioned Parquet silver layer, and are aggregated into a daily per-asset gold mart.
Everything is expressed with the DataFrame API so that Catalyst plans the work and it scales
out with the cluster.
"""

__all__ = ["schemas"]
