"""Readers and writers for the visit log, its side tables and the stage tables."""
