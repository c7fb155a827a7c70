"""Batch jobs that write outputs and commit ledgers after the write."""
