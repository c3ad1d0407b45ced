"""Finds candidate line pairs that share a segment, for an edit distance limit that grows with line length.

Each line has one more segment than the edits allowed for any match, so at least one stays intact. The
longer line of a pair must probe for it with up to one window per character, far too many to shuffle.
However, matching lines have similar lengths and a segment cannot shift far, so lines are partitioned into
a grid by length band and run of segments. Only the substrings are shuffled; their segments and
windows are generated and joined inside the task that holds the cell. There are no false negatives.

Unrelated lines share single segments by chance, increasingly so as the corpus grows. Each segment therefore
carries a prefix (``lead``): the same number of preceding characters, wrapping to the line's end for the first.
Take the running count of edits minus segments along a line, and the segment where it first reaches its minimum.
That segment is intact, and its prefix has at most one edit (Qin and Xiao, "Pigeonring", VLDB 2018).

A line's length determines how it is split. A cell is only split further, down to single segments, if it
would not fit in a task's memory. A band that is still too large falls back to shuffling its windows,
so the work per character is bounded regardless of corpus size.

Input rows are ``(line_hash, line, length, rank)``, and earlier lines have lower ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    left,
    lit,
    ln,
    pmod,
    right,
    sequence,
    shiftright,
    when,
)

from batchmine.llm.edit_distance import (
    code_units,
    edit_limit,
    max_edit_limit,
    segment_width,
    slice_code_units,
)
from batchmine.plans.sessions import create_isolated_session
from batchmine.plans.settings import rows_per_task, shuffle_partitions
from batchmine.plans.small import collect_bounded, literal_table

_SETTINGS = {
    # Small files of hashes expand into large hash tables, so only broadcast tables whose size was measured.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Avoid reshuffling rows that are already partitioned by one of the join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Inferred filters would differ between the sides of a join and prevent shuffle reuse.
    "spark.sql.constraintPropagation.enabled": "false",
    # The JVM does not JIT-compile longer methods, so Spark must split them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Delete each scan's shuffle files before the next scan writes its own.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# Smaller cells duplicate more text, so only split beyond these limits to fit in memory.
_MAX_RUNS = 4
_SEGMENTS_PER_RUN = 8

_MAX_PERIOD = 48

_MIN_SEGMENTS = 10_000
_MIN_SCAN_BYTES = 64 << 20
_ROW_BYTES = 32


def create_grid_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session configured so that grid joins do not shuffle windows."""
    return create_isolated_session(spark, _SETTINGS)


class _Cell(NamedTuple):
    """Segments ``first`` to ``last`` of the lines in a band, probed in groups of ``stride``."""

    cell: int
    part: int
    band: int
    shortest: int
    longest: int
    width: int
    first: int
    last: int
    stride: int


class _Scan(NamedTuple):
    """Cells searched in one pass over ``parts`` partitions. With ``by_key``, each cell spans all partitions."""

    cells: Sequence[_Cell]
    parts: int
    by_key: bool


@dataclass(frozen=True)
class SegmentGrid:
    """Assignment of cells to scans and, within each scan, to partitions whose segments fit in one task."""

    percent: int
    scans: Sequence[_Scan]

    @classmethod
    def fit(cls, lines: DataFrame, percent: int) -> SegmentGrid:
        """Plan a grid from the ``length`` distribution of ``lines``. Each scan shuffles up to twice the input size."""
        spark = lines.sparkSession
        length = col("length")
        band_stats = lines.groupBy(_length_band(length, percent).alias("band")).agg(
            F.min(length).alias("shortest"),
            F.max(length).alias("longest"),
            segment_width(F.min(length), percent).alias("width"),
            (max_edit_limit(F.max(length), percent) + 1).alias("segments"),
            count("*").alias("lines"),
        )
        bands = collect_bounded(band_stats, "bands of lengths")
        max_rows = rows_per_task(spark)
        scan_bytes = max(
            2 * sum(band.lines * band.longest for band in bands), _MIN_SCAN_BYTES
        )
        small_bands = [band for band in bands if band.lines <= max_rows]
        scans = [
            *_plan_scans_by_cell(
                small_bands, max_rows, scan_bytes, shuffle_partitions(spark)
            ),
            *_plan_scans_by_key(
                [band for band in bands if band.lines > max_rows], max_rows, scan_bytes
            ),
        ]
        return cls(percent, scans or [_Scan([], 1, False)])

    def sides(
        self, probe_lines: DataFrame, index_lines: DataFrame
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield each scan's windows of ``probe_lines`` and segments of ``index_lines``, to be joined by ``meet``.

        Both have the columns ``(part, key, lead, line_hash, length, rank)``. A line joins to every line of equal
        or shorter length within its edit limit, at least once with prefixes whose ``prefix_masks`` match.
        Every segment is also a window of its own line.
        """
        schema = ", ".join(f"{name} int" for name in _Cell._fields)
        for scan in self.scans:
            cells = broadcast(
                literal_table(probe_lines.sparkSession, scan.cells, schema)
            )
            probe_df = self._pieces(probe_lines, cells, scan)
            index_df = (
                probe_df
                if index_lines is probe_lines
                else self._pieces(index_lines, cells, scan)
            )
            yield _repartition_by_key(
                self._windows(probe_df), scan
            ), _repartition_by_key(self._segments(index_df), scan)

    def _pieces(self, lines: DataFrame, cells: DataFrame, scan: _Scan) -> DataFrame:
        """Extract the substring of each line that can contain a cell's segments, as ``units`` at offset ``start``."""
        length, first, last, width = map(col, ["length", "first", "last", "width"])
        min_match_length = length - edit_limit(length, self.percent)
        max_edits = max_edit_limit(length, self.percent)
        bands = sequence(
            _length_band(min_match_length, self.percent),
            _length_band(length, self.percent),
        )
        start = (first - 1) * width - least(first, shiftright(max_edits, 1))
        end = last * (width + 1) + width
        line = col("line")
        clamped_start = greatest(start, lit(0))
        substring = concat(
            right(line, -start), line.substr(clamped_start + 1, end - clamped_start)
        )
        substrings = (
            lines.withColumn("band", explode(bands))
            .join(cells, "band")
            .where((min_match_length <= col("longest")) & (first <= max_edits))
            .select(
                "part", "cell", "line_hash", "length", "rank", substring.alias("piece")
            )
        )
        return (
            (
                substrings
                if scan.by_key
                else substrings.repartitionById(scan.parts, "part")
            )
            .join(cells.drop("part"), "cell")
            .withColumns(
                {
                    "units": code_units(col("piece")),
                    "period": _estimate_period(col("piece")),
                }
            )
            .withColumns(
                {
                    "start": start,
                    "last": least(last, max_edits),
                    "limit": edit_limit(length, self.percent),
                }
            )
        )

    @staticmethod
    def _segments(substrings: DataFrame) -> DataFrame:
        segments = substrings.where("length <= longest").withColumn(
            "number", explode(sequence("first", "last"))
        )
        return _with_join_keys(
            segments,
            expr("hash(cell, number - (number - first) % stride)"),
            expr("number * width"),
        )

    @staticmethod
    def _windows(substrings: DataFrame) -> DataFrame:
        """Generate probe windows. The target segment is preceded by no more edits than segments, and the edit limit
        must cover its shift plus the remaining length difference. Periodic text is only probed for one period.
        """
        low, high, width, period = map(col, ["low", "high", "width", "period"])
        max_left_shift = (
            "least(number, shiftright(limit - greatest(length - longest, 0), 1))"
        )
        max_right_shift = "least(upto, limit, shiftright(limit + length - shortest, 1))"
        offset = low - width - col("start")
        size = high - low + 2 * width - period
        is_periodic = slice_code_units(col("units"), offset, size) == slice_code_units(
            col("units"), offset + period, size
        )
        windows = (
            substrings.withColumn(
                "number", explode(sequence("first", "last", "stride"))
            )
            .withColumn("upto", expr("least(number + stride - 1, last)"))
            .withColumn("low", expr(f"number * width - {max_left_shift}"))
            .withColumn(
                "high", expr(f"least(upto * width + {max_right_shift}, length - width)")
            )
            .withColumn("repeats", period.between(1, high - low) & is_periodic)
            .withColumn("high", expr("if(repeats, low + period - 1, high)"))
            .withColumn("sweep", F.hash("cell", "number"))
            .withColumn(
                "at", explode(expr("if(low <= high, sequence(low, high), NULL)"))
            )
        )
        return _with_join_keys(windows, col("sweep"), col("at"))


def meet(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Join windows to segments, or to their aggregates per ``(part, key)``, without shuffling or sorting either."""
    return windows.join(index.hint("shuffle_hash"), ["part", "key"])


def _plan_scans_by_cell(
    bands: Sequence[Row], max_rows: int, scan_bytes: int, n_partitions: int
) -> Iterator[_Scan]:
    """Pack whole cells into roughly ``n_partitions`` partitions and assign those to scans round-robin."""
    mean_size = sum(band.lines * band.segments for band in bands) // n_partitions
    target_size = min(max_rows, max(mean_size, _MIN_SEGMENTS))
    cells = []
    part_id = 0
    n_rows = 0
    shuffle_bytes = 0
    for band in bands:
        for first, last, stride in _split_band(band, max_rows // band.lines):
            size = (last - first + 1) * band.lines
            part_id, n_rows = (
                (part_id + 1, size)
                if n_rows and n_rows + size > target_size
                else (part_id, n_rows + size)
            )
            cells.append(_Cell(len(cells), part_id, *band[:4], first, last, stride))
            shuffle_bytes += band.lines * (
                (last - first + 1) * band.width + band.segments + _ROW_BYTES
            )
    n_scans = min(math.ceil(shuffle_bytes / scan_bytes), part_id + 1)
    for scan_id in range(n_scans):
        scan_cells = [
            cell._replace(part=cell.part // n_scans)
            for cell in cells
            if cell.part % n_scans == scan_id
        ]
        yield _Scan(scan_cells, scan_cells[-1].part + 1, False)


def _plan_scans_by_key(
    bands: Sequence[Row], max_rows: int, scan_bytes: int
) -> Iterator[_Scan]:
    """Assign cells to scans round-robin, giving each scan enough partitions to hold its segments."""
    cells, segment_counts, shuffle_bytes = [], [], 0
    for band in bands:
        for first, last, stride in _split_band(band, band.segments):
            cells.append(_Cell(len(cells), 0, *band[:4], first, last, stride))
            segment_counts.append((last - first + 1) * band.lines)
            shuffle_bytes += segment_counts[-1] * band.width * _ROW_BYTES
    n_scans = min(math.ceil(shuffle_bytes / scan_bytes), len(cells))
    for scan_id in range(n_scans):
        yield _Scan(
            cells[scan_id::n_scans],
            math.ceil(sum(segment_counts[scan_id::n_scans]) / max_rows),
            True,
        )


def _split_band(band: Row, max_run_length: int) -> Iterator[tuple[int, int, int]]:
    """Split a band into evenly sized runs of segments, yielding ``(first, last, stride)`` for each."""
    max_run_length = min(
        max_run_length, max(_SEGMENTS_PER_RUN, math.ceil(band.segments / _MAX_RUNS))
    )
    run_length = math.ceil(band.segments / math.ceil(band.segments / max_run_length))
    # When the windows of adjacent segments overlap, a single sliding-window pass covers them all.
    stride = run_length if band.segments > band.width else 1
    for first in range(0, band.segments, run_length):
        yield first, min(first + run_length, band.segments) - 1, stride


def _repartition_by_key(df: DataFrame, scan: _Scan) -> DataFrame:
    if not scan.by_key:
        return df
    return df.withColumn(
        "part", pmod("key", lit(scan.parts)).cast("int")
    ).repartitionById(scan.parts, "part")


def _length_band(length: Column, percent: int) -> Column:
    """Bucket lengths into bands three edit limits wide, so about a third of the lines also probe the band below."""
    return floor(ln(length) / math.log1p(3 * percent / 100)).cast("int")


def _estimate_period(substring: Column) -> Column:
    """Return the distance at which the substring's middle recurs, or less than 1 if it does not or ``stride`` is 1."""
    middle = substring.substr(
        expr("shiftright((last - first) * width, 1)"), col("width") + _MAX_PERIOD
    )
    return when(
        col("stride") > 1, F.position(left(middle, col("width")), middle, lit(2)) - 1
    ).otherwise(0)


def _with_join_keys(
    substrings: DataFrame, group_hash: Column, position: Column
) -> DataFrame:
    units = col("units")
    width = col("width")
    offset = position - col("start")
    # Two 32-bit join keys let Spark use its long-keyed hash table. A collision only adds a candidate.
    key = F.hash(slice_code_units(units, offset, width)).bitwiseXOR(group_hash)
    prefix = slice_code_units(units, offset - width, width)
    return substrings.select(
        "part", key.alias("key"), prefix.alias("lead"), "line_hash", "length", "rank"
    )
