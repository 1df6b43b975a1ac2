"""Helpers for running safely on a cluster: shared scratch space, checked joins, row numbers."""
