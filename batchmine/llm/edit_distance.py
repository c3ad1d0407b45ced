"""SQL expressions for bounded edit distance and the filters that prune most candidate pairs before computing it.

Distances count insertions, deletions and substitutions of code points.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    coalesce,
    concat,
    decode,
    encode,
    floor,
    getbit,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    position,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from batchmine.llm.corpus import let

MAX_LIMIT = 30
MAX_PERCENT = 25

_BYTES_PER_CHAR = 4
_SENTINEL_CHAR = b"\xff" * _BYTES_PER_CHAR
_LONG_STRING_THRESHOLD = 10_000
_NARROW_BAND = 8
_HEX_DIGITS = "0123456789ABCDEF"
_CHUNK_CHARS = 48
_MAX_CHUNK_CHARS = 10 * _CHUNK_CHARS
_ANCHOR_CHARS = 8
_ANCHOR_SEARCH_RADIUS = 32


def segment_keys(line: Column, length: Column, limit: int) -> Column:
    """Return a line's ``limit + 1`` index keys, followed by its additional probe keys.

    A line is split evenly into ``limit + 1`` segments, so ``limit`` edits leave at least one intact.
    Each key hashes the indexed line's length, the segment index and the segment text. A line only
    probes for lines no longer than itself. The first intact segment ``i`` has at most ``i`` edits
    before it and ``limit - i`` after it, which bounds how far it can have shifted
    (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
    """
    num_segments = limit + 1

    def build_key(length_diff: int, segment: int, shift: int) -> Column:
        indexed_length = length.cast("bigint") - length_diff
        start, end = (
            floor(indexed_length * boundary / num_segments).cast("int")
            for boundary in (segment, segment + 1)
        )
        return xxhash64(
            indexed_length, lit(segment), line.substr(start + shift + 1, end - start)
        )

    index_specs = [(0, segment, 0) for segment in range(num_segments)]
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in range(num_segments)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= limit - segment and (length_diff or shift)
    ]
    return array(*(build_key(*spec) for spec in index_specs + probe_specs))


def edit_limit(length: Column, percent: int) -> Column:
    """Return a pair's edit limit: ``percent`` percent of the longer line's ``length``, rounded down."""
    return _int_div(length.cast("bigint") * percent, lit(100))


def max_edit_limit(length: Column, percent: int) -> Column:
    """Return the edit limit between a line and the longest line it could match."""
    return _int_div(length.cast("bigint") * percent, lit(100 - percent))


def segment_width(length: Column, percent: int) -> Column:
    """Return a width that fits ``max_edit_limit + 1`` segments in a line. It is non-decreasing in ``length``."""
    return _int_div(
        length.cast("bigint") * (100 - percent),
        length.cast("bigint") * percent + (100 - percent),
    )


def prefix_masks(prefix: Column) -> list[Column]:
    """Return four 64-bit masks for a ``code_units`` prefix, each with two hash-selected bits.

    The masks cover the second half, the first half, and the first half shifted left and right.
    A single edit leaves the second half in place or the first half intact. So if the suffixes of two strings
    are within one edit, their first masks match, or the second mask of either is among the other's last three.
    """

    def build_mask(start: Column, count: Column) -> Column:
        hashed = F.hash(slice_code_units(prefix, start, count))
        first_bit, second_bit = (
            call_function(
                "shiftleft", _bigint_lit(1), shiftright(hashed, shift).bitwiseAND(63)
            )
            for shift in (0, 6)
        )
        return first_bit.bitwiseOR(second_bit)

    half = shiftright(F.length(prefix) - 2, 2)
    return [
        build_mask(half + 1, half + 1),
        *(build_mask(lit(start), half) for start in (1, 0, 2)),
    ]


def class_hashes(line: Column, limit: int) -> Column:
    """Partition the alphabet into ``2 * limit + 1`` classes and hash the line's subsequence for each class.

    An edit affects at most two classes, so lines within the limit share at least one hash. Unlike a
    segment key, each hash spans the whole line, regardless of where the distinguishing text is.
    """
    num_classes = 2 * limit + 1

    def hash_classes(chars: Column) -> Column:
        def hash_class(class_id: Column) -> Column:
            return xxhash64(
                class_id,
                F.filter(
                    chars,
                    lambda char: pmod(F.ascii(char), lit(num_classes)) == class_id,
                ),
            )

        return transform(sequence(lit(0), lit(num_classes - 1)), hash_class)

    return let(split(line, ""), hash_classes)


def bigram_sketch(line: Column) -> Column:
    """Return a 64-bit parity sketch of a line's hashed character bigrams."""

    def build_sketch(points: Column) -> Column:
        def toggle_bit(sketch: Column, pos: Column) -> Column:
            bit = F.hash(slice_code_points(points, pos, lit(2))).bitwiseAND(63)
            return sketch.bitwiseXOR(call_function("shiftleft", _bigint_lit(1), bit))

        return aggregate(
            _index_range(_code_point_count(points) - 1), _bigint_lit(0), toggle_bit
        )

    return let(code_points(line), build_sketch)


def sketches_may_match(one: Column, other: Column, limit: int) -> Column:
    """Return false only if the edit distance exceeds ``limit``. An edit removes and adds at most two bigrams each."""
    return bit_count(one.bitwiseXOR(other)) <= 4 * limit


def char_histogram(line: Column) -> Column:
    """Count a line's characters in 16 buckets, keyed by the last hexadecimal digit of the code point."""

    def count_digits(digits: Column) -> Column:
        return array(
            *(
                octet_length(digits) - octet_length(replace(digits, lit(digit)))
                for digit in _HEX_DIGITS
            )
        )

    return let(regexp_replace(F.hex(code_units(line)), "...(.)", "$1"), count_digits)


def edit_distance_lower_bound(
    one: Column, other: Column, length_diff: Column
) -> Column:
    """Lower-bound the edit distance from two histograms. An edit removes and adds at most one character each."""
    differences = (
        F.abs(one[bucket] - other[bucket]) for bucket in range(len(_HEX_DIGITS))
    )
    return shiftright(sum(differences, F.abs(length_diff).cast("bigint")), 1)


def banded_distance(one: Column, other: Column, limit: int) -> Column:
    """Return the edit distance between two strings, or null if it exceeds ``limit``.

    Strips the common prefix and suffix, then runs a bit-parallel recurrence (Wu and Manber,
    CACM 1992) on the band of ``2 * limit + 1`` diagonals centered on the main diagonal.
    """
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(
            f"The limit of an edit distance lies between 0 and {MAX_LIMIT}"
        )
    return let(
        _strip_common_affixes(one, other),
        lambda stripped: _bit_parallel_distance(stripped[0], stripped[1], limit),
    )


def bounded_distance(one: Column, other: Column, limit: Column) -> Column:
    """Return the edit distance, or null if it exceeds ``limit``, which can be any size and vary by row.

    Spark's ``levenshtein`` takes quadratic time even on similar strings, so the common prefix and suffix
    are stripped and very long remainders are tried with a narrow band first.
    """

    def compute_distance(stripped: Column) -> Column:
        use_narrow_band = (_code_point_count(stripped[0]) > _LONG_STRING_THRESHOLD) & (
            limit >= _NARROW_BAND
        )
        narrow_distance = when(
            use_narrow_band,
            _bit_parallel_distance(stripped[0], stripped[1], _NARROW_BAND),
        )
        return coalesce(narrow_distance, _levenshtein(stripped[0], stripped[1], limit))

    return let(_strip_common_affixes(one, other), compute_distance)


def sufficient_edits(one: Column, other: Column, limit: Column) -> Column:
    """Return an upper bound on the edit distance that is at most ``limit``, or null if there is none.

    The result is null for the same pairs as ``bounded_distance`` but may not be minimal. This allows most
    similar strings to be compared chunk by chunk in linear time. The rest fall back to a full comparison.
    """

    def count_edits(stripped: Column) -> Column:
        chunked_distance = when(
            _code_point_count(stripped[0]) > 4 * _CHUNK_CHARS,
            _chunked_edit_distance(stripped[0], stripped[1], limit),
        )
        return coalesce(chunked_distance, _levenshtein(stripped[0], stripped[1], limit))

    return let(_strip_common_affixes(one, other), count_edits)


def _levenshtein(one: Column, other: Column, limit: Column) -> Column:
    distance = call_function(
        "levenshtein", _decode_code_points(one), _decode_code_points(other), limit
    )
    return let(distance, lambda edits: when(edits >= 0, edits))


def _chunked_edit_distance(one: Column, other: Column, limit: Column) -> Column:
    """Split both strings at short matching anchors and sum the edit distances of the chunks.

    The state holds the last split position in each string and the edit count so far. It becomes null
    once the count exceeds the limit or no anchor matches within ``_MAX_CHUNK_CHARS`` characters.
    """

    def consume_chunk(state: Column, pos: Column, other_pos: Column) -> Column:
        chunk = slice_code_points(one, state[0], pos - state[0])
        other_chunk = slice_code_points(other, state[1], other_pos - state[1])
        chunk_edits = when(chunk == other_chunk, 0).otherwise(
            _levenshtein(chunk, other_chunk, limit - state[2])
        )
        return let(
            chunk_edits,
            lambda edits: when(
                edits.isNotNull(), array(pos, other_pos, state[2] + edits)
            ),
        )

    def step(state: Column, pos: Column) -> Column:
        anchor = slice_code_points(one, pos, lit(_ANCHOR_CHARS))
        expected_pos = state[1] + pos - state[0]
        search_start = greatest(state[1], expected_pos - _ANCHOR_SEARCH_RADIUS)
        window_pos = position(
            _decode_code_points(anchor),
            _decode_code_points(
                slice_code_points(
                    other, search_start, lit(2 * _ANCHOR_SEARCH_RADIUS + _ANCHOR_CHARS)
                )
            ),
        )
        shifted_pos = let(
            window_pos,
            lambda relative_pos: when(
                relative_pos > 0, search_start + relative_pos - 1
            ),
        )
        match_pos = when(
            slice_code_points(other, expected_pos, lit(_ANCHOR_CHARS)) == anchor,
            expected_pos,
        ).otherwise(shifted_pos)
        next_state = let(
            match_pos,
            lambda other_pos: when(other_pos.isNull(), state).otherwise(
                consume_chunk(state, pos, other_pos)
            ),
        )
        return when(pos - state[0] <= _MAX_CHUNK_CHARS, next_state)

    def finish(state: Column) -> Column:
        return when(
            state.isNotNull(),
            consume_chunk(state, _code_point_count(one), _code_point_count(other))[2],
        )

    anchor_positions = sequence(
        lit(_CHUNK_CHARS), _code_point_count(one) - _ANCHOR_CHARS, lit(_CHUNK_CHARS)
    )
    return aggregate(anchor_positions, lit([0, 0, 0]), step, finish)


def _strip_common_affixes(one: Column, other: Column) -> Column:
    """Return the ``code_points`` of both strings with their common prefix and suffix removed."""
    return let(
        let(array(code_points(one), code_points(other)), _strip_common_prefix),
        _strip_common_suffix,
    )


def _bit_parallel_distance(pattern: Column, text: Column, limit: int) -> Column:
    """Compute the banded edit distance. Bit ``limit + d`` of ``state[e]`` is set if ``e`` edits turn the
    ``j`` text characters read so far into the first ``j + d`` characters of the pattern.
    """
    edit_counts = range(limit + 1)

    def advance(state: Column, match_mask: Column) -> Column:
        bit_vectors = [state[0].bitwiseAND(match_mask)]
        for edits in edit_counts[1:]:
            prev_level = state[edits - 1]
            transitions = [
                state[edits].bitwiseAND(match_mask),
                prev_level,
                shiftright(prev_level, 1),
                shiftleft(bit_vectors[-1], 1),
            ]
            bit_vectors.append(reduce(lambda a, b: a.bitwiseOR(b), transitions))
        return array(*bit_vectors)

    def scan_text(padded_pattern: Column) -> Column:
        def step(state: Column, pos: Column) -> Column:
            char = slice_code_points(text, pos, lit(1))
            match_mask = sum(
                when(
                    slice_code_points(padded_pattern, pos + bit, lit(1)) == char,
                    _bigint_lit(1 << bit),
                ).otherwise(0)
                for bit in range(2 * limit + 1)
            )
            return when(state[limit] == 0, state).otherwise(
                let(match_mask, lambda mask: advance(state, mask))
            )

        def finish(state: Column) -> Column:
            final_bit = limit + _code_point_count(pattern) - _code_point_count(text)
            min_edits = coalesce(
                *(
                    when(getbit(state[edits], final_bit) == 1, edits)
                    for edits in edit_counts
                )
            )
            return when(final_bit.between(0, 2 * limit), min_edits)

        initial_state = array(
            *(_bigint_lit((2 << edits) - 1 << limit) for edits in edit_counts)
        )
        return aggregate(
            _index_range(_code_point_count(text)), initial_state, step, finish
        )

    return let(concat(lit(_SENTINEL_CHAR * limit), pattern), scan_text)


def _strip_common_prefix(pair: Column) -> Column:
    prefix_length = _common_affix_length(
        pair, lambda points, count: slice_code_points(points, lit(0), count)
    )
    return let(
        prefix_length,
        lambda n: transform(
            pair, lambda points: slice_code_points(points, n, _code_point_count(points))
        ),
    )


def _strip_common_suffix(pair: Column) -> Column:
    suffix_length = _common_affix_length(
        pair,
        lambda points, count: slice_code_points(
            points, _code_point_count(points) - count, count
        ),
    )
    return let(
        suffix_length,
        lambda n: transform(
            pair,
            lambda points: slice_code_points(
                points, lit(0), _code_point_count(points) - n
            ),
        ),
    )


def _common_affix_length(
    pair: Column, get_affix: Callable[[Column, Column], Column]
) -> Column:
    """Find the length of the longest common prefix or suffix by binary search."""
    max_length = least(_code_point_count(pair[0]), _code_point_count(pair[1]))

    def extend_match(matched_length: Column, bit: Column) -> Column:
        candidate = matched_length + call_function("shiftleft", lit(1), bit)
        return when(
            (candidate <= max_length)
            & (get_affix(pair[0], candidate) == get_affix(pair[1], candidate)),
            candidate,
        ).otherwise(matched_length)

    return aggregate(
        sequence(log2(max_length + 1).cast("int"), lit(0)), lit(0), extend_match
    )


def code_points(text: Column) -> Column:
    """Encode a string as UTF-32, whose fixed four-byte width allows constant-time indexing."""
    return encode(text, "UTF-32")


def code_units(text: Column) -> Column:
    """Return the low two bytes of each code point. Collisions are rare and only add false positives to filters."""
    truncated = unhex(regexp_replace(F.hex(code_points(text)), "....(....)", "$1"))
    expected_bytes = 2 * F.length(text)
    return let(
        encode(text, "UTF-16BE"),
        lambda units: when(F.length(units) == expected_bytes, units).otherwise(
            truncated
        ),
    )


def slice_code_units(units: Column, start: Column, count: Column) -> Column:
    """Return ``count`` characters of ``code_units`` from the zero-based position ``start``."""
    return units.substr(start * 2 + 1, count * 2)


def _decode_code_points(points: Column) -> Column:
    """Decode ``code_points`` to a string. Decoding strips a leading BOM, so prepend one to preserve the data."""
    return decode(concat(lit(codecs.BOM_UTF32_BE), points), "UTF-32")


def _code_point_count(points: Column) -> Column:
    return shiftright(octet_length(points), 2)


def slice_code_points(points: Column, start: Column, count: Column) -> Column:
    """Return ``count`` characters of ``code_points`` from the zero-based position ``start``."""
    return points.substr(start * _BYTES_PER_CHAR + 1, count * _BYTES_PER_CHAR)


def _index_range(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor).cast("int")


def _bigint_lit(value: int) -> Column:
    return lit(value).cast("bigint")
