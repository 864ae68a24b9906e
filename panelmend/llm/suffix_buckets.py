"""Task-level logic for ``suffix_dedup``: anchor selection, suffix extraction, bucket comparison.

A *window* is a substring of the minimum repeat length. Its *lead* is its minimizer: the substring
of a quarter of that length with the smallest hash. Its *anchor* is the position of the lead. Equal
windows have their anchors at the same offset, so only the suffixes that start at anchors need
sorting. Each suffix is stored as ``forward``, the bytes from the lead on, and ``backward``, the
bytes up to the lead's end in reverse, both truncated to the windows that selected this anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from panelmend.llm.batches import (
    Batches,
    binary_array,
    to_byte_buffer,
    enumerate_runs,
    list_array,
    list_offsets,
    sizes_to_offsets,
)
from panelmend.llm.string_sort import (
    common_prefix_lengths,
    multikey_quicksort,
    to_padded_matrix,
)

FORWARD, BACKWARD = "forward", "backward"

# Small enough for the working set to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 15
_SUFFIX_BATCH_SIZE = 1 << 12

_POSITION_MASK = np.uint64((1 << 20) - 1)
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Windows:
    """Anchor selection and suffix extraction for sliding windows of ``length`` bytes."""

    length: int

    @property
    def lead(self) -> int:
        """The length in bytes of the lead, which all windows of an anchor contain."""
        return max(1, self.length // 4)

    def anchors(self, texts: pa.Array) -> pa.Array:
        """Return the lead hashes (``leads``) and the ``extents`` of each text's anchors.

        An extent packs the anchor position in the high bits, followed by the 16-bit lengths of its
        backward and forward strings.
        """
        data, offsets = to_byte_buffer(texts)
        starts = range(0, len(data) - self.length + 1, _WINDOW_BATCH_SIZE)
        chunks = [self._anchors_from(start, data, offsets) for start in starts]
        rows, leads, extents = np.concatenate(
            [np.empty((3, 0), np.int64), *chunks], axis=1
        )
        bounds = np.searchsorted(rows, np.arange(len(offsets)))
        lists = [list_array(leads, bounds), list_array(extents, bounds)]
        return pa.StructArray.from_arrays(lists, ["leads", "extents"])

    def suffixes(self, batches: Batches) -> Batches:
        """Explode rows of ``(key, text, extents)`` into ``(key, anchor, forward, backward)``."""
        for batch in batches:
            data, offsets = to_byte_buffer(batch["text"])
            all_rows, _ = enumerate_runs(np.diff(list_offsets(batch["extents"])))
            all_extents = batch["extents"].flatten().to_numpy()
            for start in range(0, len(all_rows), _SUFFIX_BATCH_SIZE):
                rows = all_rows[start : start + _SUFFIX_BATCH_SIZE]
                extents = all_extents[start : start + _SUFFIX_BATCH_SIZE]
                pos = offsets[rows] + (extents >> 32)
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(rows),
                        "anchor": extents >> 32,
                        FORWARD: _read(data, pos, extents & 0xFFFF),
                        BACKWARD: _read(
                            data, pos + self.lead - 1, extents >> 16 & 0xFFFF, step=-1
                        ),
                    }
                )

    def _anchors_from(
        self, start: int, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the row, lead and extent of each run of windows with the same text and anchor."""
        leads = _hash_substrings(
            data[start : start + _WINDOW_BATCH_SIZE + self.length - 1], self.lead
        )
        minimizers = leads & ~_POSITION_MASK | np.arange(len(leads), dtype=np.uint64)
        for step in _doubling_steps(self.length - self.lead + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        is_run_start = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
        boundaries = np.concatenate([offsets, offsets - self.length + 1]) - start
        is_run_start[
            boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]
        ] = True
        run_start = np.flatnonzero(is_run_start)
        run_stop = np.append(run_start[1:], len(is_run_start)) - 1 + self.length
        anchor = (minimizers[run_start] & _POSITION_MASK).astype(np.int64)
        row = np.searchsorted(offsets, start + run_start, side="right") - 1
        sizes = (anchor + self.lead - run_start) << 16 | (run_stop - anchor)
        extent = (start + anchor - offsets[row]) << 32 | sizes
        is_within_text = start + run_stop <= offsets[row + 1]
        return np.stack([row, leads[anchor].view(np.int64), extent])[:, is_within_text]


class Bucket:
    """Sorts and compares one bucket of suffixes, range-partitioned by their ``major`` string.

    A window is identified by its prefix length in the major string; the minor string supplies the
    rest. Two windows are equal if, in the sort order of each string, every adjacent pair between
    them has a longest common prefix (LCP) at least as long as their prefix of that string. Rows
    with a null key are used only for comparison.
    """

    def __init__(self, suffixes: pa.RecordBatch, windows: Windows, major: str):
        self._windows, self._rows = windows, suffixes
        self._major = major
        self._minor = BACKWARD if major == FORWARD else FORWARD
        self._order, self._shared, sizes = self._sort(self._major)
        minor_order, self._minor_shared, minor_sizes = self._sort(self._minor)
        self._minor_rank = np.argsort(minor_order)[self._order]
        self._most = sizes[self._order]
        self._least = windows.length + windows.lead - minor_sizes[self._order]

        lcp_with_first = np.minimum.accumulate(self._shared)
        lcp_with_last = np.minimum.accumulate(np.roll(self._shared, -1)[::-1])[::-1]
        # Windows up to this prefix length are "open": they may have a duplicate in another bucket.
        self._most_open = np.minimum(
            np.maximum(lcp_with_first, lcp_with_last), self._most
        )

        self._repeated = np.zeros((windows.length + 2, len(self._order)), bool)
        self._first_of_kind = np.zeros_like(self._repeated)
        for prefix_len in range(windows.lead, windows.length + 1):
            self._compare(prefix_len)

    def repeats(self) -> pa.Table:
        """Return ``(key, start, stop)`` for each run of windows duplicated within this bucket."""
        ranks, edges = np.nonzero(np.diff(self._repeated, axis=0).T)
        rows = self._order[ranks[::2]]
        min_len = edges[::2] + 1
        max_len = edges[1::2]
        if self._major == BACKWARD:
            min_len, max_len = self._other_side(max_len), self._other_side(min_len)
        anchor = self._rows["anchor"].fill_null(0).to_numpy()[rows]
        keys = self._rows["key"].take(rows)
        runs = {
            "key": keys,
            "start": anchor + min_len - self._windows.length,
            "stop": anchor + max_len,
        }
        return pa.table(runs).filter(keys.is_valid())

    def open_suffixes(self) -> pa.Table:
        """Return the suffixes truncated to their open windows, which may match in another bucket.

        Suffixes whose open windows are all known repeats are deduplicated and get a null key.
        """
        ranks = np.flatnonzero(self._most_open >= self._least)
        min_len = self._least[ranks]
        max_len = self._most_open[ranks]
        is_open = np.arange(len(self._repeated))[:, None] <= max_len
        is_resolved = (self._repeated[:, ranks] & is_open).sum(
            axis=0
        ) == max_len - min_len + 1
        suffixes = self._cut_down(ranks, min_len, max_len)
        resolved = suffixes.filter(is_resolved).group_by(
            [FORWARD, BACKWARD], use_threads=False
        )
        parts = [suffixes.filter(~is_resolved), resolved.aggregate([])]
        return pa.concat_tables(parts, promote_options="default")

    def open_windows(self) -> pa.Table:
        """Return one suffix per distinct open window, truncated to that window."""
        is_open = np.arange(len(self._repeated))[:, None] <= self._most_open
        prefix_len, ranks = np.nonzero(self._first_of_kind & is_open)
        return self._cut_down(ranks, prefix_len, prefix_len)

    def _sort(self, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        matrix, sizes = to_padded_matrix(self._rows[side], self._windows.length)
        order = multikey_quicksort(matrix)
        return order, common_prefix_lengths(matrix[order]), sizes

    def _compare(self, prefix_len: int) -> None:
        ranks = np.flatnonzero((self._least <= prefix_len) & (prefix_len <= self._most))
        major_group = np.cumsum(self._shared < prefix_len)[ranks]
        minor_group = np.cumsum(self._minor_shared < self._other_side(prefix_len))
        group_ids = (
            major_group * len(self._order) + minor_group[self._minor_rank[ranks]]
        )
        unique = np.unique_all(group_ids)
        self._repeated[prefix_len, ranks] = unique.counts[unique.inverse_indices] > 1
        self._first_of_kind[prefix_len, ranks[unique.indices]] = True

    def _other_side(self, prefix_len: int | np.ndarray) -> int | np.ndarray:
        return self._windows.length + self._windows.lead - prefix_len

    def _cut_down(
        self, ranks: np.ndarray, min_len: np.ndarray, max_len: np.ndarray
    ) -> pa.Table:
        rows = self._order[ranks]
        columns = {name: self._rows[name].take(rows) for name in ("key", "anchor")}
        for side, sizes in (
            (self._major, max_len),
            (self._minor, self._other_side(min_len)),
        ):
            matrix, _ = to_padded_matrix(
                self._rows[side].take(rows), self._windows.length
            )
            truncated = matrix[np.arange(matrix.shape[1]) < sizes[:, None]]
            columns[side] = binary_array(truncated, sizes_to_offsets(sizes))
        return pa.table(columns)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from 1 to ``width`` positions by doubling."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


def _hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes. Collisions affect performance, not correctness."""
    hashes = data.astype(np.uint64) + np.uint64(1)
    for level, step in enumerate(_doubling_steps(width)):
        hashes = (
            hashes[:-step] * np.uint64(pow(_ODD_MULTIPLIER, 2**level, 2**64))
            + hashes[step:]
        )
    return hashes * np.uint64(_ODD_MULTIPLIER)


def _read(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, step: int = 1
) -> pa.Array:
    run_ids, positions = enumerate_runs(sizes)
    return binary_array(
        data[starts[run_ids] + step * positions], sizes_to_offsets(sizes)
    )
