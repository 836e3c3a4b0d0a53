"""Reusable table operators: ordered keys, first row per key, size-checked lookups,
constraint checks, CSV output and connected components."""
