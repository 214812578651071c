"""Task-local Jaccard similarity join: Voronoi partitioning by pivot, then an exact join."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from lightyard.llm.text import offsets

# Floating-point tolerance for distance bounds. The threshold test itself uses integer arithmetic.
_EPSILON = 1e-9


class Cell(NamedTuple):
    """A pivot's Voronoi cell and its window: the outside sets that may match sets in the cell."""

    pivot: int
    inside: np.ndarray
    inside_distances: np.ndarray
    window: np.ndarray
    window_distances: np.ndarray


class MetricSpace:
    """Non-empty sets, identified by index, and the similarity ``links`` found among them so far.

    A link is an edge ``(a, b, distance)``. Unless ``every_link`` is set, sets in the same
    connected component are not compared again, and the links form a spanning forest.
    """

    def __init__(
        self, sets: list[np.ndarray], threshold_percent: int, every_link: bool
    ):
        self.percent = threshold_percent
        self.every_link = every_link
        self.radius = 1 - threshold_percent / 100 + _EPSILON
        self.sizes = np.array([len(shingles) for shingles in sets])
        vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(codes, offsets(self.sizes)[1:-1])
        self.marks = np.zeros(len(vocabulary), np.int32)
        self.labels = np.arange(len(sets))
        self.links: list[tuple[int, int, float]] = []

    def probe(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare a set with candidates and record links. Return distances and a match mask."""
        self.marks[self.sets[query]] = 1
        hits = self.marks[
            np.concatenate([self.sets[candidate] for candidate in candidates])
        ]
        self.marks[self.sets[query]] = 0
        overlaps = np.add.reduceat(
            hits, offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )
        union_sizes = self.sizes[query] + self.sizes[candidates] - overlaps
        distances = 1 - overlaps / union_sizes
        is_match = 100 * overlaps >= self.percent * union_sizes

        new_matches = np.flatnonzero(
            is_match & (self.labels[candidates] != self.labels[query])
        )
        if len(new_matches) and not self.every_link:
            merged_labels, first_indices = np.unique(
                self.labels[candidates[new_matches]], return_index=True
            )
            self.labels[np.isin(self.labels, merged_labels)], new_matches = (
                self.labels[query],
                new_matches[first_indices],
            )
        self.links += zip(
            [query] * len(new_matches), candidates[new_matches], distances[new_matches]
        )
        return distances, is_match

    def divide(
        self, pivots: np.ndarray, members: np.ndarray
    ) -> tuple[list[Cell], np.ndarray]:
        """Record all links of the pivots. Return their cells and the unassigned members.

        A member is assigned to its nearest pivot if it matches it. By the triangle inequality, its
        matches are within twice the radius of that pivot. Candidates in that range that are in a
        later cell or unassigned form the window.
        """
        candidates = np.append(pivots, members)
        probes = [self.probe(pivot, candidates) for pivot in pivots]
        distances, is_match = (
            np.array(part)[:, len(pivots) :] for part in zip(*probes)
        )
        nearest = np.where(is_match, distances, np.inf).argmin(axis=0)
        assignments = np.where(is_match.any(axis=0), nearest, len(pivots))
        cells = []
        for cell_index, (pivot, pivot_distances) in enumerate(zip(pivots, distances)):
            in_cell = assignments == cell_index
            is_disconnected = self.labels[members] != self.labels[pivot]
            in_window = (
                (assignments > cell_index)
                & (pivot_distances <= 2 * self.radius)
                & is_disconnected
            )
            cells.append(
                Cell(
                    pivot,
                    members[in_cell],
                    pivot_distances[in_cell],
                    members[in_window],
                    pivot_distances[in_window],
                )
            )
        return cells, members[assignments == len(pivots)]

    def join_across(self, cell: Cell) -> None:
        """Join a cell with its window, comparing only pairs at a similar distance from the pivot.

        A set's overlap with the whole cell bounds its overlap with any member, pruning most pairs.
        """
        if not (len(cell.inside) and len(cell.window)):
            return
        in_cell = np.zeros(len(self.marks), bool)
        sizes = self.sizes[cell.inside]
        in_cell[np.concatenate([self.sets[member] for member in cell.inside])] = True
        for query, distance in zip(cell.window, cell.window_distances):
            max_overlap = np.count_nonzero(in_cell[self.sets[query]])
            is_candidate = np.abs(cell.inside_distances - distance) <= self.radius
            is_candidate &= (100 + self.percent) * max_overlap >= self.percent * (
                self.sizes[query] + sizes
            )
            if len(
                candidates := cell.inside[
                    is_candidate & (self.labels[cell.inside] != self.labels[query])
                ]
            ):
                self.probe(query, candidates)

    def join_within(self, members: np.ndarray, max_pivots: int) -> None:
        """Self-join a region by partitioning it repeatedly until no pairs remain."""
        regions = [members]
        while regions:
            if len(region := regions.pop()) > 1:
                cells, unassigned = self.divide(
                    *np.split(region, [min(max_pivots, math.isqrt(len(region)))])
                )
                for cell in cells:
                    self.join_across(cell)
                regions += [
                    unassigned,
                    *(cell.inside for cell in cells if self.every_link),
                ]
