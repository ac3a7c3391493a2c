"""Exact Jaccard similarity join on word shingles (partition method; Deng, Li, Wen and Feng, 2015).

Similar sets differ in few shingles. If shingles are hashed into more segments than there are
differences, the two sets must match exactly in at least one segment. With half as many segments,
at least one must differ by at most one shingle.

- :mod:`shingles` converts texts to shingle sets, and :mod:`segments` partitions them by size band.
- :mod:`screening` prunes the many sets that have too many unshared segments.
- :mod:`probing` indexes the rest with their one-deletion neighbours, and picks the cheapest probes.
- :mod:`verifying` verifies the candidates by exact word-level comparison.
- :mod:`join` runs these steps and groups the documents into connected components.
"""
