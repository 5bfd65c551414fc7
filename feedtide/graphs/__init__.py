"""Iterative algorithms on mention, reply and hashtag graphs.

Each iteration is materialized to scratch storage, so losing an executor recomputes at most one iteration.
Joins within an iteration read materialized tables on both sides, which lets adaptive query execution split
the skewed partitions of high-degree nodes across tasks.
"""
