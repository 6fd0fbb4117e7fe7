"""Exact edit-similarity join on lines, using segment matches to generate candidates.

If the longer line of a pair is split into n segments, k edits leave at least n - k intact. That
many also occur in the shorter line with no more edits before and after them than there are
segments, which bounds how far they can shift, as in Li et al., "Pass-Join" (2011). Only pairs with
that many matches are verified, and there are no false negatives.

This holds for any n disjoint segments, so each task indexes only the rarest segments of its build
side (``is_host``), a set of lines of similar length. Every line of compatible length then probes
the index with its substrings at the positions a segment could have shifted to. When lines of
compatible length span many tasks, compute grows quadratically with their number. Disk usage does
not: the lines are then written once, and each task reads its probe side from storage instead of
receiving shuffled copies.
"""

import math
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, pmod, xxhash64

from hitwatch.llm.edit_distance import exceeds_edit_limit, within_edits
from hitwatch.llm.texts import (
    ROW_BYTES,
    Characters,
    mix64,
    counts_to_offsets,
    release_memory,
)
from hitwatch.session import default_settings
from hitwatch.sources.exports import read_parquet
from hitwatch.sources.workspace import Staged, scratch_path, stage, build_and_stage

# Limits on a task's build side: approximate total characters, and longest-to-shortest line ratio.
CHARACTERS_PER_TASK = 2**24
_LENGTH_RATIO = 1.25

# Shuffle lines to the tasks they probe only if the average replication factor is at most this.
MAX_SHUFFLED_COPIES = 2

# Each task scans the stored lines separately, so cap the number of tasks per core in a job.
_TASKS_PER_CORE = 8

# Spark would otherwise run a union of single partitions as one task.
_SEPARATE_TASKS = {"spark.sql.unionOutputPartitioning": "false"}

# Values rarely repeat, so dictionary encoding would be wasted work.
_PACKED_TEXT = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}

# Size segments so that this many stay intact, plus one per _EDITS_PER_WHOLE_SEGMENT edits. This
# keeps a common phrase from producing a candidate pair.
_WHOLE_SEGMENTS = 2
_EDITS_PER_WHOLE_SEGMENT = 28

# Spurious matches grow quadratically with a pair's edit limit, so long lines require quadratically
# more intact segments, if they have enough. The first extra one is required at this many edits.
_LONG_LINE_EDITS = 56

# Maximum hash tables per index, and the number of hash bits used to estimate segment frequency.
_TABLES = 48
_TALLY_BITS = 20

# A probe line skips its own component if that has more than _FEW_HOSTS build lines. Components are
# first refreshed after _PAIRS_PER_HOST candidates per build line.
_FEW_HOSTS = 8
_PAIRS_PER_HOST = 8

# Approximate batch sizes, in order: substrings, matches, probe-side characters, candidate pair
# characters, and characters of pairs to verify.
_STEP = 2**16
_MATCHES = 2**19
_VISITOR_CHARACTERS = 2**20
_CANDIDATE_CHARACTERS = 2**23
_PAIR_CHARACTERS = 2**20

# N-gram length for the count filter, and hash buckets per character of a pair's longer line.
_GRAM_LENGTH = 4
_CELLS_PER_CHARACTER = 4

_MULTIPLIERS = mix64(np.arange(32)).astype(np.uint32) | 1
_TOP_BIT = np.uint32(2**31)
_FAR = 2**31 - 1


def find_component_edges(
    lines: DataFrame, size_counts: dict[int, int], percent: int
) -> Staged:
    """Return component edges ``(a, b)`` with the same connectivity as all similar line pairs.

    ``lines`` contains distinct ``line`` values with their ``size`` and currently known
    ``component``. ``size_counts`` maps each size to its number of lines.
    """
    spark = lines.sparkSession
    tasks = list(_plan_tasks(size_counts, percent))
    if not tasks:
        return stage(spark.range(0).selectExpr("id AS a", "id AS b"))
    shuffled_chars = sum(
        size * size_counts[size] for task in tasks for size in task.sizes
    )
    if shuffled_chars > MAX_SHUFFLED_COPIES * sum(
        size * count for size, count in size_counts.items()
    ):
        return build_and_stage(spark, _find_edges_via_storage, lines, tasks, percent)
    routes = [
        (task_id, size, task.part if size >= task.hosted[0] else -1, task.parts)
        for task_id, task in enumerate(tasks)
        for size in task.sizes
    ]
    task_inputs = (
        _route_to_tasks(lines, routes)
        .select("task", _is_build_side().alias("is_host"), "component", "size", "line")
        .repartitionById(len(tasks), "task")
        .sortWithinPartitions(desc("is_host"), expr("if(is_host, component, size)"))
    )
    return stage(_searched(task_inputs, percent))


def store(lines: DataFrame, *partition_cols: str) -> DataFrame:
    """Write a partitioned scratch table, more compressed than staged tables, and read it back."""
    spark = lines.sparkSession
    path = scratch_path(lines.sparkSession)
    lines.write.options(**_PACKED_TEXT).partitionBy(*partition_cols).parquet(path)
    return read_parquet(spark, path, lines.schema)


@dataclass(frozen=True)
class _SearchTask:
    """A task that indexes hash partition ``part`` of the lines whose size is in ``hosted``.

    Every line whose size is in ``sizes`` probes that index.
    """

    hosted: list[int]
    sizes: list[int]
    part: int
    parts: int


def _max_edits(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    return size * (100 - percent) // 100


def _plan_tasks(size_counts: dict[int, int], percent: int) -> Iterator[_SearchTask]:
    """Yield tasks in order of line size. Lines too short to allow an edit are probe-only."""
    sizes = sorted(size_counts)
    buckets = []
    bucket_chars = math.inf
    for size in (size for size in sizes if _max_edits(size, percent)):
        bucket_chars += size * size_counts[size]
        if bucket_chars > CHARACTERS_PER_TASK or size > _LENGTH_RATIO * buckets[-1][0]:
            buckets.append([])
            bucket_chars = size * size_counts[size]
        buckets[-1].append(size)
    for bucket in buckets:
        min_size = bucket[0] - _max_edits(bucket[0], percent)
        probe_sizes = (
            sizes[bisect_left(sizes, min_size) : bisect_left(sizes, bucket[0])] + bucket
        )
        n_parts = math.ceil(
            sum(size * size_counts[size] for size in bucket) / CHARACTERS_PER_TASK
        )
        yield from (
            _SearchTask(bucket, probe_sizes, part, n_parts) for part in range(n_parts)
        )


def _route_to_tasks(
    lines: DataFrame, routes: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Broadcast-join the routing table on ``size``, adding ``task``, ``part`` and ``parts``."""
    routing_table = pa.table(
        list(np.array(routes, np.int32).T), ["task", "size", "part", "parts"]
    )
    return lines.join(
        broadcast(lines.sparkSession.createDataFrame(routing_table)), "size"
    )


def _is_build_side() -> Column:
    return pmod(xxhash64("line"), "parts") == col("part")


def _find_edges_via_storage(
    lines: DataFrame, tasks: list[_SearchTask], percent: int
) -> DataFrame:
    """Find edges by writing lines once, partitioned by build task, for each task to scan."""
    spark = lines.sparkSession
    build_routes = [
        (task_id, size, task.part, task.parts)
        for task_id, task in enumerate(tasks)
        for size in task.hosted
    ]
    build_routes += [
        (len(tasks), size, 0, 1) for size in tasks[0].sizes if size < tasks[0].hosted[0]
    ]
    routed = (
        _route_to_tasks(lines, build_routes)
        .where(_is_build_side())
        .select("component", "size", "line", "task")
    )
    partitioned = routed.repartitionById(len(tasks) + 1, "task")
    stored = store(partitioned.sortWithinPartitions("task", "size"), "task")

    def read_task_input(task_id: int) -> DataFrame:
        task = tasks[task_id]
        first = bisect_left(tasks, task.sizes[0], key=lambda other: other.hosted[-1])
        last = task_id - task.part + task.parts - 1
        build_df = stored.where(f"task = {task_id}").selectExpr("*", "true AS is_host")
        probe_df = stored.where(
            f"(task BETWEEN {first} AND {last} OR task = {len(tasks)}) AND task != {task_id} "
            f"AND size >= {task.sizes[0]}"
        ).selectExpr("*", "false AS is_host")
        return (
            build_df.coalesce(1)
            .sortWithinPartitions("component")
            .union(probe_df)
            .coalesce(1)
        )

    task_ids = range(len(tasks))
    tasks_per_job = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    jobs = (
        _balanced_union(list(map(read_task_input, task_ids[n : n + tasks_per_job])))
        for n in task_ids[::tasks_per_job]
    )
    with default_settings(spark, _SEPARATE_TASKS):
        return _balanced_union([stage(_searched(job, percent)).rows for job in jobs])


def _balanced_union(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, which Spark analyses much faster than a long chain."""
    mid = len(dfs) // 2
    return (
        _balanced_union(dfs[:mid]).union(_balanced_union(dfs[mid:])) if mid else dfs[0]
    )


def _searched(visits: DataFrame, percent: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _find_task_edges(batches, percent)
        release_memory()

    return visits.mapInArrow(search, "a long, b long")


def _find_task_edges(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges for one task. Build rows must come first, sorted by component."""
    buffered, batches = [], _require_build_side_first(batches)
    for batch in batches:
        buffered.append(batch)
        if batch["is_host"].false_count:
            break
    build_batches = [
        batch[:count] for batch in buffered if (count := batch["is_host"].true_count)
    ]
    if not build_batches:
        deque(
            batches, maxlen=0
        )  # Drain the iterator to check for out-of-order build rows.
        return
    index = _SegmentIndex(build_batches, percent)
    first_probe_batch = buffered[-1][buffered[-1]["is_host"].true_count :]
    del buffered, build_batches
    for texts, *pairs in _iter_candidate_batches(
        index, chain([index.own, first_probe_batch], batches)
    ):
        _verify_and_merge_components(
            index, pa.concat_arrays(texts), *map(np.concatenate, pairs)
        )
    if index.merged:
        yield pa.record_batch(
            {"a": list(index.merged), "b": list(index.merged.values())}
        )


def _require_build_side_first(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Raise if a build row follows a probe row, since it would miss the index and lose edges."""
    previous_is_build = True
    for batch in batches:
        is_build = np.append(
            previous_is_build, batch["is_host"].to_numpy(zero_copy_only=False)
        )
        if (is_build[1:] > is_build[:-1]).any():
            raise RuntimeError("the hosts of a task must come before its visitors")
        previous_is_build = is_build[-1]
        yield batch


class _SegmentIndex:
    """Inverted index of the rarest build-side segments, with a small hash table per position range.

    Positions are measured from the nearer end of the line, where a segment can shift least. Each
    table is a bitmap with one bit per slot, and a slot's rank (the number of set bits before it)
    locates its posting list of build lines.
    """

    def __init__(self, build_batches: list[pa.RecordBatch], percent: int):
        (self.own,) = pa.Table.from_batches(build_batches).combine_chunks().to_batches()
        self.lines, self.components = self.own["line"], self.own["component"].to_numpy()
        self.sizes = self.own["size"].to_numpy().astype(np.int32)
        self.edits = _max_edits(self.sizes.astype(np.int64), percent)
        target_segments = (
            self.edits + _WHOLE_SEGMENTS + self.edits // _EDITS_PER_WHOLE_SEGMENT
        )
        self.width = max(int((self.sizes // target_segments).min()), 1)
        self.segments = self.sizes // self.width
        target_segments += self.edits**2 // _LONG_LINE_EDITS**2
        self.needed = np.minimum(self.segments, target_segments) - self.edits
        self.narrow = Characters.narrow(self.lines, self.sizes)

        half_segments = (int(self.segments.max()) + 1) // 2
        segments_per_table = math.ceil(2 * half_segments / _TABLES)
        table_ids = np.arange(2 * half_segments) // segments_per_table
        self.slot_bits = (len(self.sizes) * segments_per_table).bit_length() + 5
        # Per-table bounds on segment positions in a probe line, relative to its start and its end.
        self.first, self.last = (
            np.full((table_ids[-1] + 1, 2), sentinel) for sentinel in (_FAR, -_FAR)
        )
        self._file(np.concatenate(list(self._entries(table_ids))))

        # Union-find parents, their snapshot at the last regroup, and the resulting sorted roots.
        self.merged, self.known, self.groups = {}, {}, self.components
        self.spent, self.patience = 0, _PAIRS_PER_HOST * len(self.sizes)

    def candidates(self, lines: Characters, components: np.ndarray) -> Iterator[tuple]:
        """Yield candidate probe and build ids, sorted by probe id and descending match count."""
        sizes = np.diff(lines.offsets)
        for probe_ids, build_ids, match_counts in self._matches(lines, components):
            size_diffs = self.sizes[build_ids] - sizes[probe_ids]
            a = components[probe_ids]
            b = self.components[build_ids]
            is_longer = (size_diffs > 0) | (size_diffs == 0) & (a < b)
            is_eligible = is_longer & (size_diffs <= self.edits[build_ids]) & (a != b)
            selected = np.flatnonzero(
                is_eligible & (match_counts >= self.needed[build_ids])
            )
            selected = selected[
                np.lexsort((-match_counts[selected], probe_ids[selected]))
            ]
            yield probe_ids[selected], build_ids[selected]

    def _cut(self, chunk: slice, columns: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each build line's segment start offsets and a mask of its unused middle columns."""
        column_ids = np.arange(columns, dtype=np.int32)
        n_segments = self.segments[chunk, None]
        excess = columns * self.width - self.sizes[chunk, None]
        is_padding = (column_ids >= (n_segments + 1) // 2) & (
            column_ids < columns - n_segments // 2
        )
        return (
            column_ids * self.width - excess * (column_ids >= columns // 2)
        ) * ~is_padding, is_padding

    def _entries(self, table_ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield ``slot << 32 | build_id`` entries for the rarest segments of each build line.

        Also record how far those segments can shift in ``self.first`` and ``self.last``.
        """
        columns = len(table_ids)
        hashes = np.empty((len(self.sizes), columns), np.uint32)
        chunks = _uniform_batch_slices(*hashes.shape)
        windows = sliding_window_view(self.narrow.codes, self.width)
        for chunk in chunks:
            codes = windows[
                self.narrow.offsets[chunk, None] + self._cut(chunk, columns)[0]
            ]
            hashes[chunk] = _hash_windows(codes.ravel(), self.width)[
                :: self.width
            ].reshape(-1, columns)
        frequencies = np.zeros(2**_TALLY_BITS, np.int32)
        np.add.at(frequencies, hashes.ravel() >> 32 - _TALLY_BITS, np.int32(1))
        frequencies = np.sqrt(4 * frequencies).clip(max=254).astype(np.uint8)
        column_ids = np.arange(columns, dtype=_select_uint_dtype(256 * columns))
        for chunk in chunks:
            positions, is_padding = self._cut(chunk, columns)
            ranks = frequencies.take(hashes[chunk] >> 32 - _TALLY_BITS)
            ranks[is_padding] = 255
            ranks = ranks.astype(column_ids.dtype) * columns + column_ids
            last = (self.edits[chunk, None] + self.needed[chunk, None] - 1).astype(
                np.int32
            )
            is_selected = ranks <= np.take_along_axis(np.sort(ranks), last, axis=1)
            n_before = is_selected.cumsum(axis=1, dtype=np.int32) - 1
            n_after = last - n_before
            from_end = positions - self.sizes[chunk, None]
            max_shift = np.minimum(n_before, n_after)
            ranges = [
                (positions - n_before, positions + max_shift),
                (from_end - max_shift, from_end + n_after),
            ]
            for side, (low, high) in enumerate(ranges):
                np.minimum.at(
                    self.first[:, side],
                    table_ids,
                    np.where(is_selected, low, _FAR).min(0),
                )
                np.maximum.at(
                    self.last[:, side],
                    table_ids,
                    np.where(is_selected, high, -_FAR).max(0),
                )
            slots = table_ids << self.slot_bits | hashes[chunk] >> 32 - self.slot_bits
            yield (slots << 32 | np.arange(chunk.start, chunk.stop)[:, None])[
                is_selected
            ]

    def _file(self, entries: np.ndarray) -> None:
        """Populate the hash tables and posting lists.

        Slots with a single build line reuse that line's singleton posting list to save space.
        """
        entries.sort()
        build_ids = entries.astype(np.uint32)
        slots = entries >> 32
        n_lines = len(self.sizes)
        is_first = np.concatenate([[True], slots[1:] != slots[:-1], [True]])
        is_shared = ~(is_first[:-1] & is_first[1:])
        is_first = is_first[:-1]
        slots = slots[is_first]
        self.bits = np.zeros((len(self.first), 2 ** (self.slot_bits - 5)), np.uint32)
        np.add.at(
            self.bits.ravel(), slots >> 5, _TOP_BIT >> (slots.astype(np.uint32) & 31)
        )
        self.set_so_far = np.bitwise_count(self.bits).cumsum(axis=1, dtype=np.int32)

        shared_indices = np.flatnonzero(is_shared)
        self.hosts = np.append(
            np.arange(n_lines, dtype=np.uint32), build_ids[shared_indices]
        )
        is_list_start = np.concatenate(
            [np.ones(n_lines, bool), is_first[shared_indices], [True]]
        )
        self.starts, list_ids = (
            np.flatnonzero(is_list_start).astype(np.int32),
            is_list_start[:-1].cumsum() - 1,
        )
        self.keys = list_ids << 32 | self.hosts
        build_ids[shared_indices] = list_ids[n_lines:]
        self.runs = np.split(build_ids[is_first], self.set_so_far[:-1, -1].cumsum())

    def _hits(self, lines: Characters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of probe ids and posting list ids for substrings that hit an occupied slot.

        Substrings are ordered by position, then by probe line. Probe lines have similar lengths,
        so the substrings each table needs are contiguous and overlapping tables can share them.
        """
        sizes = np.diff(lines.offsets)
        n_lines = len(sizes)
        min_size = int(sizes.min())
        max_size = int(sizes.max())
        rows = sliding_window_view(np.pad(lines.codes, (0, max_size)), max_size)[
            lines.offsets[:-1]
        ]
        slots = _hash_windows(
            rows.T.ravel(), self.width, self.slot_bits, stride=n_lines
        )
        word_indices = np.right_shift(slots, 5, out=np.empty(len(slots), np.intp))
        slots &= 31
        starts = (
            np.maximum(self.first[:, 0], min_size + self.first[:, 1]).clip(0) * n_lines
        )
        ends = (np.minimum(self.last[:, 0], max_size + self.last[:, 1]) + 1) * n_lines
        tables = zip(self.bits, self.set_so_far, self.runs)
        for start, end, (bitmap, prefix_counts, list_ids) in zip(
            starts, ends.clip(0, len(slots)), tables
        ):
            # Copying loads the table into the CPU cache much faster than random reads would.
            bitmap = bitmap.copy()
            prefix_counts = prefix_counts.copy()
            list_ids = list_ids.copy()
            for low, high in pairwise([*range(start, end, _STEP), end]):
                shifted_words = bitmap.take(word_indices[low:high], mode="clip")
                shifted_words <<= slots[low:high]
                hits = (shifted_words >= _TOP_BIT).nonzero()[0]
                ranks = prefix_counts.take(
                    word_indices[low:high].take(hits, mode="clip"), mode="clip"
                )
                ranks -= np.bitwise_count(shifted_words.take(hits, mode="clip"))
                probe_ids = hits.astype(np.uint32) + np.uint32(low % n_lines)
                probe_ids -= probe_ids // n_lines * n_lines
                yield probe_ids, list_ids.take(ranks, mode="clip")

    def _lookups(
        self, lines: Characters, components: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Probe the index and return the matches in single-entry slots, then those in shared slots.

        Single-entry matches pack the probe id in the high bits and the build id in the low bits.
        Shared matches are sorted probe ids, each with the start and length of a range of postings.
        """
        id_bits = len(self.starts).bit_length()
        dtype = _select_uint_dtype(len(components) + 1 << id_bits)
        hits = [
            probe_ids.astype(dtype) << id_bits | list_ids
            for probe_ids, list_ids in self._hits(lines)
        ]
        hits = np.concatenate([np.zeros(0, dtype), *hits])
        is_singleton = hits & 2**id_bits - 1 < len(self.sizes)
        singletons = hits.compress(is_singleton)
        hits = np.sort(hits.compress(~is_singleton))
        # Count each shared posting list once per probe line to bound matches for repetitive lines.
        hits = hits[_is_run_start(hits)]
        probe_ids, list_ids = (hits >> id_bits).astype(np.int64), (
            hits & 2**id_bits - 1
        ).astype(np.int64)
        starts = self.starts.take(list_ids)
        ends = self.starts[1:].take(list_ids)

        # Skip the probe line's own component so large near-duplicate clusters generate no pairs.
        roots = _find_roots(self.known, components)
        component_bounds = [
            self.groups.searchsorted(roots, side) for side in ("left", "right")
        ]
        in_large_component = component_bounds[1] - component_bounds[0] > _FEW_HOSTS
        if in_large_component.any():
            to_split = np.flatnonzero(in_large_component.take(probe_ids))
            skip_starts, skip_ends = (
                self.keys.searchsorted(
                    list_ids[to_split] << 32 | bound[probe_ids[to_split]]
                )
                for bound in component_bounds
            )
            starts = np.insert(starts, to_split + 1, skip_ends)
            ends = np.insert(ends, to_split, skip_starts)
            probe_ids = np.insert(probe_ids, to_split, probe_ids[to_split])
        return singletons, probe_ids, starts, ends - starts

    def _matches(self, lines: Characters, components: np.ndarray) -> Iterator[tuple]:
        """Yield batches of probe ids, build ids and match counts for pairs that may qualify."""
        singletons, probe_ids, starts, counts = self._lookups(lines, components)
        offsets = counts_to_offsets(counts)
        bounds = probe_ids.searchsorted(np.arange(len(components) + 1))
        id_bits = len(self.starts).bit_length()
        min_repeats = int(self.needed.min()) - 1
        chunks = list(_weighted_batch_slices(np.diff(offsets[bounds]) + 1, _MATCHES))
        if len(chunks) > 1:
            singletons.sort()
        split_keys = (
            np.array([chunk.start for chunk in chunks[1:]], singletons.dtype) << id_bits
        )
        for probe_slice, singleton_pairs in zip(
            chunks, np.split(singletons, singletons.searchsorted(split_keys))
        ):
            hit_slice = slice(bounds[probe_slice.start], bounds[probe_slice.stop])
            rows = np.arange(hit_slice.stop - hit_slice.start).repeat(counts[hit_slice])
            posting_indices = np.arange(
                offsets[hit_slice.start], offsets[hit_slice.stop]
            )
            posting_indices += (starts[hit_slice] - offsets[hit_slice]).take(
                rows, mode="clip"
            )
            pairs = (probe_ids[hit_slice].astype(singletons.dtype) << id_bits).take(
                rows, mode="clip"
            )
            pairs = np.concatenate(
                [pairs | self.hosts.take(posting_indices, mode="clip"), singleton_pairs]
            )
            pairs.sort()
            repeated = pairs[min_repeats:][
                pairs[min_repeats:] == pairs[: max(len(pairs) - min_repeats, 0)]
            ]
            run_starts = np.flatnonzero(_is_run_start(repeated))
            pairs = repeated[run_starts].astype(np.int64)
            yield pairs >> id_bits, pairs & 2**id_bits - 1, np.diff(
                run_starts, append=len(repeated)
            ) + min_repeats
            self.spent, n_processed = self.spent + len(pairs), probe_slice.stop
            is_stale = self.spent > self.patience and len(self.merged) > len(self.known)
            if is_stale and n_processed < len(components):
                self._regroup()
                remaining = Characters(lines.codes, lines.offsets[n_processed:])
                for relative_ids, *matches in self._matches(
                    remaining, components[n_processed:]
                ):
                    yield n_processed + relative_ids, *matches
                return

    def _regroup(self) -> None:
        """Re-sort each posting list by the current component roots.

        The next regroup is deferred until the number of candidates has doubled.
        """
        self.known, self.patience = dict(self.merged), 2 * self.spent
        roots = _find_roots(self.known, self.components)
        order = roots.argsort()
        self.keys = np.sort(self.keys >> 32 << 32 | order.argsort()[self.hosts])
        self.groups, self.hosts = roots[order], order[self.keys & 0xFFFFFFFF].astype(
            np.uint32
        )


def _hash_windows(
    codes: np.ndarray, width: int, bits: int = 32, stride: int = 1
) -> np.ndarray:
    """Hash each window of ``width`` codes ``stride`` apart by combining two shorter windows."""
    overlap = (width - 1) * stride
    result = np.empty(max(len(codes) - overlap, 0), np.uint32)
    chunk_size = max(_STEP, 4 * overlap)
    for start in range(0, len(result), chunk_size):
        hashes = codes[start : start + chunk_size + overlap].astype(np.uint32)
        hashed_width = 1
        while hashed_width < width:
            step = min(hashed_width, width - hashed_width)
            combined = (
                hashes[: -step * stride] * _MULTIPLIERS[hashed_width.bit_length()]
            )
            combined += hashes[step * stride :]
            hashes = combined
            hashed_width = hashed_width + step
        hashes *= _MULTIPLIERS[0]
        np.right_shift(hashes, 32 - bits, out=result[start : start + chunk_size])
    return result


def _is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return is_first


def _select_uint_dtype(limit: int) -> type:
    """Return a dtype for values below ``limit``, preferring uint32 as it sorts twice as fast."""
    return np.uint32 if limit <= 2**32 else np.uint64


def _iter_candidate_batches(
    index: _SegmentIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[Iterator[tuple]]:
    """Yield candidate batches: probe texts, plus each pair's probe component, build id and rank."""
    buffered, buffered_chars = [], 0
    for batch in batches:
        sizes = batch["size"].to_numpy()
        order = sizes.argsort(kind="stable")
        for chunk in _weighted_batch_slices(
            np.full(len(sizes), sizes.max(initial=0)), _VISITOR_CHARACTERS
        ):
            probe_batch = batch.take(order[chunk])
            lines = probe_batch["line"]
            components = probe_batch["component"].to_numpy()
            probe_chars = Characters.narrow(lines, sizes[order[chunk]])
            for probe_ids, build_ids in index.candidates(probe_chars, components):
                ranks = np.arange(len(probe_ids)) - probe_ids.searchsorted(probe_ids)
                buffered.append(
                    (
                        lines.take(probe_ids[ranks == 0]),
                        components[probe_ids],
                        build_ids,
                        ranks,
                    )
                )
                buffered_chars += int(index.sizes[build_ids].sum())
                if buffered_chars >= _CANDIDATE_CHARACTERS:
                    yield zip(*buffered)
                    buffered, buffered_chars = [], 0
    if buffered_chars:
        yield zip(*buffered)


def _verify_and_merge_components(
    index: _SegmentIndex, texts: pa.Array, *pairs: np.ndarray
) -> None:
    """Verify candidate pairs and merge the components of those within the edit limit.

    Each round checks more candidates per probe line, so an early merge can prune the rest.
    """
    parents = index.merged
    probe_chars = Characters.narrow(texts)
    rank_limit = 2
    pairs = [np.cumsum(pairs[-1] == 0) - 1, *pairs]
    while len(pairs[0]):
        probe_ids, components, build_ids, ranks = pairs
        a = _find_roots(parents, components)
        b = _find_roots(parents, index.components[build_ids])
        to_verify = np.flatnonzero((a != b) & (ranks < rank_limit))
        endpoints = build_ids[to_verify], probe_ids[to_verify]
        to_verify = to_verify[
            ~exceeds_edit_limit(
                index.narrow, probe_chars, *endpoints, index.edits[build_ids[to_verify]]
            )
        ]
        for chunk in _weighted_batch_slices(
            index.sizes[build_ids[to_verify]] + ROW_BYTES, _PAIR_CHARACTERS
        ):
            pair_ids = to_verify[chunk]
            left = Characters.of(texts.take(probe_ids[pair_ids]))
            right = Characters.of(index.lines.take(build_ids[pair_ids]))
            edit_limits = index.edits[build_ids[pair_ids]]
            edit_limits[
                _count_missing_ngrams(left, right) > _GRAM_LENGTH * edit_limits
            ] = -1
            matched = pair_ids[within_edits(left, right, edit_limits)]
            for endpoints in zip(a[matched].tolist(), b[matched].tolist()):
                low, high = sorted(
                    _find_root(parents, endpoint) for endpoint in endpoints
                )
                if low != high:
                    parents[high] = low
        is_pending = (a != b) & (ranks >= rank_limit)
        pairs, rank_limit = [column[is_pending] for column in pairs], 16 * rank_limit


def _count_missing_ngrams(left: Characters, right: Characters) -> np.ndarray:
    """Return a lower bound on how many n-grams of each right text are missing from the left text.

    One edit changes only a few n-grams. Hash collisions can only hide a missing n-gram, so the
    count is never an overestimate.
    """
    offsets = _CELLS_PER_CHARACTER * right.offsets
    count_diffs = np.zeros(offsets[-1] + 1, np.int32)
    for side, sign in ((right, 1), (left, -1)):
        sizes = np.diff(side.offsets)
        buckets = np.zeros(len(side.codes), np.int64)
        buckets[: 1 - _GRAM_LENGTH] = _hash_windows(side.codes, _GRAM_LENGTH) >> 4
        buckets *= np.diff(offsets).repeat(sizes)
        buckets >>= 28
        buckets += offsets[:-1].repeat(sizes)
        for from_end in range(
            1, _GRAM_LENGTH
        ):  # N-grams that overrun a text go to a dummy bucket.
            buckets[side.offsets[1:][sizes >= from_end] - from_end] = offsets[-1]
        np.add.at(count_diffs, buckets, np.int32(sign))
    return np.add.reduceat(
        np.maximum(count_diffs, 0, out=count_diffs)[:-1], offsets[:-1], dtype=np.int32
    )


def _find_root(parents: dict[int, int], component: int) -> int:
    path = []
    while component in parents:
        path.append(component)
        component = parents[component]
    parents.update(dict.fromkeys(path, component))
    return component


def _find_roots(parents: dict[int, int], components: np.ndarray) -> np.ndarray:
    roots, inverse = np.unique(components, return_inverse=True)
    has_parent = np.isin(roots, np.fromiter(parents, np.int64), assume_unique=True)
    roots[has_parent] = [
        _find_root(parents, component) for component in roots[has_parent].tolist()
    ]
    return roots[inverse]


def _weighted_batch_slices(weights: np.ndarray, load: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each with a total weight of about ``load``."""
    offsets = counts_to_offsets(weights)
    starts = offsets.searchsorted(np.arange(0, offsets[-1], load))
    return (slice(*bounds) for bounds in pairwise(np.union1d(starts, [len(weights)])))


def _uniform_batch_slices(rows: int, weight: int) -> list[slice]:
    """Split rows of equal ``weight`` into slices, each with a total weight of about ``_STEP``."""
    return [
        slice(*bounds)
        for bounds in pairwise([*range(0, rows, _STEP // weight + 1), rows])
    ]
