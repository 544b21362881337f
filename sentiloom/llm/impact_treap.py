"""K2-treap: a compressed quadtree over a grid of terms and documents that keeps its largest values on top.

Each node stands for a square cell and holds the point with the cell's largest
value; the points left are dealt to its four quadrants.  A node's value therefore
bounds all that lies below it, and there are as many nodes as points.  Nodes are
stored level by level in the order of their cells, so four bits per node, which
quadrants go on, are enough to find every child by counting.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

LEAF_COLUMNS = 2048
"""Ranges of at most so many documents are scored at once instead of being halved."""

_ONES = np.array([bin(mask).count("1") for mask in range(16)], dtype=np.int64)
_BEFORE = np.array([[bin(mask & ((1 << q) - 1)).count("1") for q in range(4)] for mask in range(16)], dtype=np.int64)


def _spread(values: np.ndarray) -> np.ndarray:
    """The bits of 32-bit values, each followed by a zero bit."""
    values = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        values = (values | (values << np.uint64(shift))) & np.uint64(mask)
    return values


@dataclass
class Treap:
    """``height`` halvings lead from the root to single cells; the arrays have one entry per node."""

    height: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    quadrants: np.ndarray

    def __post_init__(self) -> None:
        counts = _ONES[self.quadrants]
        self.first_child = 1 + np.cumsum(counts) - counts

    def children(self, nodes: np.ndarray, quadrant: np.ndarray) -> np.ndarray:
        """The child of each node in the given quadrant, or -1."""
        masks = self.quadrants[nodes]
        return np.where(masks >> quadrant & 1, self.first_child[nodes] + _BEFORE[masks, quadrant], -1)


def build_treap(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> Treap:
    """Treap of the points (row, column), each given once, with values from 0 to 2**31 - 1."""
    height = int(max(rows.max(initial=0), columns.max(initial=0))).bit_length()
    codes = _spread(rows) << np.uint64(1) | _spread(columns)
    order = np.argsort(codes)
    codes, values = codes[order], values[order].astype(np.int64)
    left, levels, masks = np.arange(len(order)), [], []
    parents = None
    for depth in range(height + 1):
        if not len(left):
            break
        cells = codes[left] >> np.uint64(2 * (height - depth))
        heads = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
        if parents is not None:
            above = cells[heads] >> np.uint64(2)
            mask = np.zeros(len(parents), np.uint8)
            np.bitwise_or.at(mask, np.searchsorted(parents, above), (1 << (cells[heads] & np.uint64(3)).astype(np.int64)).astype(np.uint8))
            masks.append(mask)
        top = np.maximum.reduceat(values[left] << 32 | np.arange(len(left)), heads) & 0xFFFFFFFF
        levels.append(left[top])
        parents = cells[heads]
        left = np.delete(left, top)
    if parents is not None:
        masks.append(np.zeros(len(parents), np.uint8))
    nodes = np.concatenate(levels) if levels else np.zeros(0, np.int64)
    return Treap(height, rows[order][nodes].astype(np.int32), columns[order][nodes].astype(np.int32),
                 values[nodes].astype(np.int32), np.concatenate(masks) if masks else np.zeros(0, np.uint8))


def _row_points(treap: Treap, depth: int, terms: np.ndarray, rows: np.ndarray, nodes: np.ndarray):
    """All points of the given rows at or below their nodes: term, column and value of each."""
    found = []
    while len(nodes):
        own = treap.row[nodes] == rows
        found.append((terms[own], treap.column[nodes[own]], treap.value[nodes[own]]))
        if depth == treap.height:
            break
        half = (rows >> (treap.height - depth - 1) & 1) << 1
        below = np.concatenate([treap.children(nodes, half), treap.children(nodes, half | 1)])
        keep = below >= 0
        terms, rows, nodes, depth = np.tile(terms, 2)[keep], np.tile(rows, 2)[keep], below[keep], depth + 1
    return [np.concatenate(part) for part in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3


def best_columns(treap: Treap, rows: np.ndarray, weights: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` columns with the largest weighted sums over distinct ``rows``.

    Sums of 0 don't count, and equal sums go by ``ids``, which has one for each
    column.  Ranges of columns are opened best first by the sum of their rows' bounds; a
    range whose bound is below the ``k``-th best sum, and all after it, are left out.
    """
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(treap.value) or not len(rows):
        return best_ids, best
    everything = np.arange(len(rows))
    none = np.zeros(0, np.int64)
    # An open range: negative bound, first column, depth, terms with a node in it, these nodes, and points found above them.
    queue = [(-np.inf, 0, 0, everything, np.zeros(len(rows), np.int64), (none, none, none))]
    while queue:
        bound, first, depth, terms, nodes, (held_terms, held_columns, held_values) = heapq.heappop(queue)
        if len(best) == k and -bound < best[-1]:
            break
        width = 1 << (treap.height - depth)
        if width <= LEAF_COLUMNS:
            found = _row_points(treap, depth, terms, rows[terms], nodes)
            points, columns, values = (np.concatenate(pair) for pair in zip(found, (held_terms, held_columns, held_values), strict=True))
            sums = np.zeros(min(width, len(ids) - first), np.int64)
            np.add.at(sums, columns - first, weights[points] * values)
            good = np.flatnonzero(sums >= max(1, best[-1] if len(best) == k else 1))
            best_ids, best = np.concatenate([best_ids, ids[first + good]]), np.concatenate([best, sums[good]])
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
            continue
        own = treap.row[nodes] == rows[terms]
        held_terms = np.concatenate([held_terms, terms[own]])
        held_columns = np.concatenate([held_columns, treap.column[nodes[own]]])
        held_values = np.concatenate([held_values, treap.value[nodes[own]]])
        half = (rows[terms] >> (treap.height - depth - 1) & 1) << 1
        for side in (0, 1):
            start = first + side * width // 2
            if start >= len(ids):
                continue
            below = treap.children(nodes, half | side)
            within = (held_columns >= start) & (held_columns < start + width // 2)
            limits = np.zeros(len(rows), np.int64)
            limits[terms[below >= 0]] = treap.value[below[below >= 0]]
            np.maximum.at(limits, held_terms[within], held_values[within])
            bound = int((limits * weights).sum())
            if bound and not (len(best) == k and bound < best[-1]):
                heapq.heappush(queue, (-bound, start, depth + 1, terms[below >= 0], below[below >= 0],
                                       (held_terms[within], held_columns[within], held_values[within])))
    return best_ids, best
