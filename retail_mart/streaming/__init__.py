"""Structured Streaming jobs: continuous ingestion, staging, clickstream aggregates and fact upserts.

Every job reads its source as a file stream with a schema fixed up front, keeps its progress and
state in a checkpoint folder inside the cluster-shared folder, and writes through an exactly-once
sink (the Parquet file sink, or an idempotent keyed merge in ``foreachBatch``). Runs use the
available-now trigger: process everything present, then stop; a rerun resumes from the checkpoint.
"""
