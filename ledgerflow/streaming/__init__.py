"""Structured Streaming versions of the ingest and the daily reports.

The ledger arrives as files in a landing folder.  Each query reads it as a stream in
arrival order, keeps its progress (and any aggregation state) in a checkpoint folder and
writes its table with idempotent micro-batch commits, so a query stopped at any point and
restarted from its checkpoint neither loses nor double counts a row.
"""
