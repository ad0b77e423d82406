"""Distributed building blocks that Spark's built-in operators lack."""
