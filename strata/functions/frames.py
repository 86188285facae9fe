"""Combining many DataFrames without quadratic plan analysis.

Folding a long list with ``unionByName`` or ``crossJoin`` one frame at a time makes
every step analyse the whole plan built so far. Combining pairwise, as a balanced
tree, keeps the plan the same size but analyses it in O(n log n).
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _balanced(frames: list[DataFrame], combine) -> DataFrame:
    items = list(frames)
    if not items:
        raise ValueError("no frames to combine")
    while len(items) > 1:
        paired = [combine(items[i], items[i + 1]) for i in range(0, len(items) - 1, 2)]
        if len(items) % 2:
            paired.append(items[-1])
        items = paired
    return items[0]


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Bag union of frames with the same columns (matched by name)."""
    return _balanced(frames, lambda a, b: a.unionByName(b))


def side_by_side(frames: list[DataFrame]) -> DataFrame:
    """Columns of one-row frames combined into one row (each input has exactly one row)."""
    return _balanced(frames, lambda a, b: a.crossJoin(b))
