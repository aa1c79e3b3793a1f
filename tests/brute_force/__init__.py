"""Brute-force reference implementations of the queries, sharing no code with the library.

Each module mirrors the one of the same name in ``pulseloom.plans`` in plain Python. Each query
function takes a ``ReferenceModel`` and returns the expected rows as tuples. Timestamps are integer
microseconds since the epoch.
"""
