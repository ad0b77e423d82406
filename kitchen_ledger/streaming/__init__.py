"""Structured Streaming jobs that keep derived tables current.

Every job reads its change feed with ``readStream`` and keeps per-key state
in Spark's state store (``applyInPandasWithState`` for order-dependent
rules, built-in aggregations otherwise).  Results are published through an
idempotent keyed change log (:mod:`kitchen_ledger.streaming.sinks`) or a
file sink, and checkpoints live under the shared checkpoint folder, so a
stopped job resumes where it left off without counting anything twice.
"""
