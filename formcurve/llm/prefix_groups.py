"""Grouped prefix join for one pair of blocks: filter candidate groups, then verify member pairs."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from formcurve.llm import arrays
from formcurve.llm.tasks import ColumnBatch

LINK_SCHEMA = "doc_id long, root long, links long"

# Maximum number of cells per chunk of the indicator matrix used to compute set intersections.
MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Block:
    """The set size and prefix of each group, and the remaining shared shingles of each member."""

    sizes: np.ndarray
    prefixes: pa.ListArray
    group_of: np.ndarray
    doc_ids: np.ndarray
    copies: np.ndarray
    suffixes: pa.ListArray

    @classmethod
    def from_row(cls, groups: pa.ListScalar) -> "Block":
        sizes, prefixes, members = groups.values.flatten()
        doc_ids, copies, suffixes = members.flatten().flatten()
        group_indices = arrays.segment_ids(
            arrays.lengths_to_offsets(members.value_lengths().to_numpy())
        )
        return cls(
            sizes.to_numpy(),
            prefixes,
            group_indices,
            doc_ids.to_numpy(),
            copies.to_numpy(),
            suffixes,
        )

    def shingles(self, member_indices: np.ndarray) -> list[pa.ListArray]:
        return [
            self.prefixes.take(self.group_of[member_indices]),
            self.suffixes.take(member_indices),
        ]


def link_blocks(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[ColumnBatch]:
    """Yield each linked member's link count and smallest reachable id within each pair of blocks.

    This is enough to compute connected components and link counts, and takes one row per member
    instead of one per link.
    """
    for batch in batches:
        summaries = []
        for left_row, right_row in zip(batch["left"], batch["right"]):
            left = Block.from_row(left_row)
            right = Block.from_row(right_row) if right_row.is_valid else left
            adjacency = _verify_pairs(
                left, right, _candidate_group_pairs(left, right, threshold), threshold
            )
            if adjacency.any():
                summaries.append(_summarize_links(left, right, adjacency))
        if summaries:
            yield dict(
                zip(("doc_id", "root", "links"), np.concatenate(summaries, axis=1))
            )


def _candidate_group_pairs(
    left: Block, right: Block, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the group pairs that pass the prefix, length and positional filters.

    Shingles in the prefix that ends first in the global order can only match within the other
    prefix. The overlap is therefore at most the prefix overlap plus the length of one suffix.
    """
    prefix_overlaps = _intersection_sizes([left.prefixes], [right.prefixes])
    max_sizes, min_sizes = (
        ufunc.outer(left.sizes, right.sizes) for ufunc in (np.maximum, np.minimum)
    )
    suffix_lengths = -(-max_sizes * threshold.numerator // threshold.denominator) - 1
    max_overlaps = np.minimum(prefix_overlaps + suffix_lengths, min_sizes)
    return (prefix_overlaps > 0) & _meets_threshold(
        max_overlaps, max_sizes + min_sizes, threshold
    )


def _verify_pairs(
    left: Block, right: Block, group_pairs: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Expand group pairs into member pairs and keep those that meet the Jaccard threshold."""
    member_pairs = group_pairs[np.ix_(left.group_of, right.group_of)]
    if left is right:
        np.fill_diagonal(member_pairs, False)
    rows = np.flatnonzero(member_pairs.any(axis=1))
    columns = np.flatnonzero(member_pairs.any(axis=0))
    if len(rows):
        size_sums = np.add.outer(
            left.sizes[left.group_of[rows]], right.sizes[right.group_of[columns]]
        )
        overlaps = _intersection_sizes(left.shingles(rows), right.shingles(columns))
        member_pairs[np.ix_(rows, columns)] &= _meets_threshold(
            overlaps, size_sums, threshold
        )
    return member_pairs


def _meets_threshold(
    overlaps: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlaps * threshold.denominator >= (size_sums - overlaps) * threshold.numerator
    )


def _intersection_sizes(
    left: list[pa.ListArray], right: list[pa.ListArray]
) -> np.ndarray:
    """Compute pairwise intersection sizes of left and right sets. A set may span several arrays."""
    row_counts = len(left[0]), len(right[0])
    parts = [(part, 0) for part in left] + [(part, row_counts[0]) for part in right]
    rows = np.concatenate(
        [
            part.value_parent_indices().to_numpy() + row_offset
            for part, row_offset in parts
        ]
    )
    values = np.concatenate([part.flatten().to_numpy() for part, _ in parts])
    unique_values, columns = np.unique(values, return_inverse=True)
    overlaps = np.zeros(row_counts, np.int64)
    chunk_width = max(MATRIX_CELLS // sum(row_counts), 1)
    for start in range(0, len(unique_values), chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        matrix = np.zeros(
            (sum(row_counts), min(chunk_width, len(unique_values) - start)), np.float32
        )
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (matrix[: row_counts[0]] @ matrix[row_counts[0] :].T).astype(
            np.int64
        )
    return overlaps


def _summarize_links(left: Block, right: Block, adjacency: np.ndarray) -> np.ndarray:
    ids, copies = left.doc_ids, left.copies
    if left is not right:
        ids = np.append(ids, right.doc_ids)
        copies = np.append(copies, right.copies)
        adjacency = np.pad(adjacency, ((0, len(right.doc_ids)), (len(left.doc_ids), 0)))
        adjacency = adjacency | adjacency.T
    roots = ids.copy()
    unvisited = adjacency.any(axis=1)
    has_links = unvisited.copy()
    while unvisited.any():
        component = frontier = np.arange(len(ids)) == unvisited.argmax()
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~component
            component = component | frontier
        roots[component], unvisited[component] = ids[component].min(), False
    return np.stack([ids, roots, adjacency @ copies])[:, has_links]
