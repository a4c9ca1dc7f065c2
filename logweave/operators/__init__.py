"""Reusable DataFrame transformations.

Operations that are a single Spark call (``select``, ``where``, ``union``,
``count``) are used directly by the jobs; the functions here add semantics
on top: parameter-driven filters, flag-aware anti joins, null-preserving
value lists, deterministic top-N, scalable global positions.
"""
