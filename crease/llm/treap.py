"""A K2-treap: a compressed quadtree over a square grid that also tells the greatest value of every quadrant.

Each level keeps one byte for each quadrant that holds anything: which of its four
quarters do. A quarter's place on the next level follows from counting the marks
before it, so no pointers are stored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Level(NamedTuple):
    """The filled quadrants of one size: which quarters are filled, how many filled quarters come before, and the greatest value."""

    quarters: np.ndarray
    before: np.ndarray
    greatest: np.ndarray


def interleave(rows: np.ndarray, columns: np.ndarray, height: int) -> np.ndarray:
    """The path to a cell: two bits for each level, from the whole grid down."""
    path = np.zeros(len(rows), np.int64)
    for bit in range(height - 1, -1, -1):
        path = path << 2 | (rows >> bit & 1) << 1 | columns >> bit & 1
    return path


class Treap:
    """A grid of positive numbers with ``2 ** height`` rows and columns."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int) -> None:
        self.height = height
        path = interleave(rows, columns, height)
        order = np.argsort(path)
        path, values = path[order], values[order]
        self.levels = [Level(np.zeros(len(path), np.uint8), np.zeros(len(path), np.int32), values)]
        for _ in range(height):
            begins = np.flatnonzero(np.diff(path >> 2, prepend=-1))
            quarters = np.bitwise_or.reduceat(np.uint8(1) << (path & 3).astype(np.uint8), begins) if len(path) else np.empty(0, np.uint8)
            values = np.maximum.reduceat(values, begins) if len(path) else values
            self.levels.append(Level(quarters, begins.astype(np.int32), values))
            path = path[begins] >> 2
        self.levels.reverse()

    def descend(self, depth: int, nodes: np.ndarray, rows: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From quadrants of one level to the quarter on the way to these rows, in their left or right half: node and greatest value.

        An empty quadrant is -1 and has nothing below it; its greatest value is 0.
        """
        level, below = self.levels[depth], self.levels[depth + 1]
        quarter = ((rows >> (self.height - depth - 1) & 1) << 1 | right).astype(np.uint8)
        marks = level.quarters[nodes]
        filled = (nodes >= 0) & (marks >> quarter & 1 > 0)
        place = level.before[nodes] + np.bitwise_count(marks & ((np.uint8(1) << quarter) - np.uint8(1)))
        child = np.where(filled, place, -1)
        return child, np.where(filled, below.greatest[child], 0)


def find_best(treap: Treap, rows: np.ndarray, weights: np.ndarray, most: int, least: int = 1, stride: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """The columns with the greatest weighted sums over some rows, and these sums.

    Returns every column that may be among the ``most`` greatest with a sum of
    ``least`` or more, ties included, in no order. The paths to all rows descend
    together over halves of column ranges. A range whose bound, the weighted sum of
    its quadrants' greatest values, falls short is left; of the others, the
    most promising go first, ``stride`` at a time.
    """
    if not len(treap.levels[-1].greatest):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    start = np.zeros((1, len(rows)), np.int64)
    waiting = {0: (np.zeros(1, np.int64), start, treap.levels[0].greatest[start] @ weights)}
    columns, sums = np.empty(0, np.int64), np.empty(0, np.int64)
    while waiting:
        depth = max(waiting, key=lambda at: (waiting[at][2].max(), at))
        ranges, nodes, bounds = waiting.pop(depth)
        kept = bounds >= least
        ranges, nodes, bounds = ranges[kept], nodes[kept], bounds[kept]
        if not len(ranges):
            continue
        if len(ranges) > stride:
            order = np.argpartition(-bounds, stride)
            rest, order = order[stride:], order[:stride]
            waiting[depth] = ranges[rest], nodes[rest], bounds[rest]
            ranges, nodes = ranges[order], nodes[order]
        ranges = np.concatenate([ranges * 2, ranges * 2 + 1])
        nodes, values = treap.descend(depth, np.vstack([nodes, nodes]), rows, (ranges & 1)[:, None])
        bounds = values @ weights
        kept = bounds >= least
        ranges, nodes, bounds = ranges[kept], nodes[kept], bounds[kept]
        if depth + 1 == treap.height:
            columns, sums = np.append(columns, ranges), np.append(sums, bounds)
            if len(sums) >= most:
                least = max(least, int(np.partition(sums, -most)[-most]))
                columns, sums = columns[sums >= least], sums[sums >= least]
        elif len(ranges):
            if depth + 1 in waiting:
                ranges, nodes, bounds = (np.concatenate(both) for both in zip(waiting[depth + 1], (ranges, nodes, bounds), strict=True))
            waiting[depth + 1] = ranges, nodes, bounds
    return columns, sums
