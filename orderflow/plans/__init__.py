"""Runnable jobs: each reads the order tables from a folder, composes the
operators and returns (or writes) the result."""
