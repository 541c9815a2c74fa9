"""Pigeonhole signatures for sets (Deng, Li, Wen and Feng, "An efficient partition based method for exact set
similarity joins", VLDB 2016).

The hash space is partitioned into segments. For two sets that differ in at most ``H`` elements, a probe budget of
``H + 1`` *steps* is allocated across the segments, at most two per segment. Under any such allocation, some segment
has fewer differences than steps: with one step its subsets match exactly, and with two they match after at most
one deletion.

Sets are only comparable if they are partitioned identically, so the segment count is fixed per size band. A pair is
compared in the band of its smaller set. A set small enough to match sets in the next lower band is replicated to
that band, where it is flagged with ``is_guest``.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from bagwarden.llm.arrays import Lists, concat_ranges, mix64

# Wider bands replicate fewer sets, but split their small sets into more segments than necessary.
_BAND_RATIO = Fraction(8, 5)


class Placements(NamedTuple):
    """Assignments of sets to the size bands where they may have matches, each with its probe budget (``steps``)."""

    row: np.ndarray
    is_guest: np.ndarray
    band: np.ndarray
    segments: np.ndarray
    steps: np.ndarray

    def where(self, mask: np.ndarray) -> "Placements":
        """Return the placements selected by ``mask``."""
        return Placements(*(column[mask] for column in self))


class Segmentation:
    """Size bands and segment counts for a Jaccard ``threshold``.

    Each band gets about ``segments_per_step`` segments for each step of its maximum probe budget.
    """

    def __init__(self, threshold: Fraction, segments_per_step: float) -> None:
        self.threshold = threshold
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(_BAND_RATIO, 1 / threshold))
            )
        self.band_tops = np.array(upper_bounds)
        max_steps = [
            math.floor(bound * (1 - threshold) / threshold) + 1
            for bound in upper_bounds
        ]
        self.band_segments = np.array(
            [math.ceil(steps * segments_per_step) + 1 for steps in max_steps]
        )

    def place(self, sizes: np.ndarray) -> Placements:
        """Return the primary band placement of each non-empty set, followed by the lower-band replicas."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        primary_band = np.searchsorted(self.band_tops, sizes)
        min_match_size = -(-sizes * numerator // denominator)
        primary_rows = np.flatnonzero(sizes)
        replica_rows = np.flatnonzero(
            np.searchsorted(self.band_tops, min_match_size) < primary_band
        )
        rows = np.concatenate([primary_rows, replica_rows])
        is_replica = np.arange(len(rows)) >= len(primary_rows)
        band = primary_band[rows] - is_replica
        max_match_size = np.where(
            is_replica, self.band_tops[band], sizes[rows] * denominator // numerator
        )
        max_differences = (
            (sizes[rows] + max_match_size)
            * (denominator - numerator)
            // (denominator + numerator)
        )
        return Placements(
            rows, is_replica, band, self.band_segments[band], max_differences + 1
        )


def compute_segment_signatures(
    sets: Lists, placements: Placements
) -> tuple[Lists, Lists, np.ndarray]:
    """Return each placement's segment signatures and elements, plus the index of each element's signature.

    A signature is the sum of the subset's hashes and a salt for the band and segment, so an element can be deleted
    by subtracting its hash. Empty subsets also get a signature, since two sets may match only on empty segments.
    """
    elements = sets.take(placements.row)
    salts = mix64(
        np.repeat(placements.band << 40, placements.segments)
        + concat_ranges(0, placements.segments)
    )
    signatures = Lists.of_sizes(salts, placements.segments)
    segment_ids = (
        (elements.values >> 32)
        * np.repeat(placements.segments.astype(np.uint64), elements.sizes)
    ) >> 32
    signature_indices = np.repeat(
        signatures.bounds[:-1], elements.sizes
    ) + segment_ids.view(np.int64)
    np.add.at(signatures.values, signature_indices, elements.values)
    return signatures, elements, signature_indices
