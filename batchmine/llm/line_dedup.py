"""Corpus-wide fuzzy line deduplication by edit distance, using only Spark SQL functions.

Lines are shuffled as hashes for as long as possible. A first pass over the segment index finds lines
that share a segment with a different line, without generating pairs. Only those lines are read again,
once per distinct text, for candidate generation and verification.

Short lines have a fixed edit limit and probe for segments at a few offsets. For long lines the limit grows
with length, so they are searched with a ``SegmentGrid``. For each segment it contains, a line joins the cluster
of that segment's earliest owner, and is compared within its clusters. Neither search has false negatives.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    crc32,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    lit,
    ltrim,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from batchmine.llm.corpus import (
    ROW_KEY,
    left_join_lookup,
    let,
    alias_columns,
    row_key,
    remove_at_indices,
)
from batchmine.llm.edit_distance import (
    MAX_LIMIT,
    MAX_PERCENT,
    banded_distance,
    bigram_sketch,
    bounded_distance,
    class_hashes,
    edit_limit,
    edit_distance_lower_bound,
    prefix_masks,
    segment_keys,
    sketches_may_match,
    sufficient_edits,
    char_histogram,
)
from batchmine.llm.segment_grid import SegmentGrid, create_grid_session, meet
from batchmine.llm.sieve import apply_bloom_filter
from batchmine.operators.joins import repartition_join
from batchmine.plans.lineage import MeasuredFrame, snapshot
from batchmine.plans.lookups import fits_broadcast, lookup, shuffled_lookup
from batchmine.plans.sessions import bind_to_session, release_finished_work
from batchmine.plans.settings import shuffle_partitions

MAX_EDITS = 2
EDIT_PERCENT = 5
MIN_CHARS = 24

# A line's text is identified by two independent hashes, 96 bits in total.
LINE_KEY = ["line_hash", "line_crc"]
OTHER_LINE_KEY = ["other_line_hash", "other_line_crc"]

_POSITION_KEY = [*ROW_KEY, "line_no"]
_HOT_SEGMENT_THRESHOLD = 64
_FREQUENT_LINE_THRESHOLD = 64
_BLOCK_KEY = ["owner", "block"]
_CHARS_OF_A_BLOCK = 1 << 17
_MAX_PRIMARY_CLUSTERS = 4
_VARIANT_WINDOW_THRESHOLD = 3
_MERGE_ROUNDS = 2
_MAX_CANDIDATE_OWNERS = 4
_MAX_FULL_COMPARE_CHARS = 800


@dataclass(frozen=True)
class LineMatches:
    """All line positions, and the unique links ``(LINE_KEY, OTHER_LINE_KEY, distance)`` between distinct lines."""

    occurrences: DataFrame
    links: DataFrame

    def repeats(self) -> DataFrame:
        """Return the positions of duplicate lines, with the earliest linked position as ``original``."""
        position = struct(*_POSITION_KEY)
        symmetric_links = self.links.select(*LINE_KEY, *OTHER_LINE_KEY).union(
            self.links.select(*OTHER_LINE_KEY, *LINE_KEY)
        )
        linked = snapshot(
            symmetric_links.select(*LINE_KEY, lit(True).alias("is_linked")).distinct()
        )
        lines = self.occurrences.groupBy(*LINE_KEY).agg(
            F.min(position).alias("first"), count("*").alias("times")
        )
        matched = lines.join(linked.rows, LINE_KEY, "left").where(
            "times > 1 OR is_linked"
        )
        first_positions = snapshot(matched.select(*LINE_KEY, "first.*"))

        neighbor_positions = lookup(symmetric_links, first_positions, LINE_KEY).select(
            *OTHER_LINE_KEY, *_POSITION_KEY
        )
        earliest = (
            first_positions.rows.union(neighbor_positions)
            .groupBy(*LINE_KEY)
            .agg(F.min(position).alias("first"))
        )
        first_columns = [
            col(f"first.{name}").alias(f"first_{name}") for name in _POSITION_KEY
        ]
        originals = snapshot(earliest.select(*LINE_KEY, *first_columns))
        original = struct(*(col(f"first_{name}").alias(name) for name in _POSITION_KEY))
        joined = lookup(
            self.occurrences.select(*_POSITION_KEY, *LINE_KEY), originals, LINE_KEY
        )
        return joined.where(position > original).select(
            *_POSITION_KEY, original.alias("original")
        )


@dataclass(frozen=True)
class _LongLineMatchRule:
    """Match criteria for long lines. ``left`` and ``right`` are structs with ``length`` and a ``tally`` histogram."""

    max_edits: int
    percent: int
    measure: Callable[[Column, Column, Column], Column]

    def limit(self, left: Column, right: Column) -> Column:
        """Return the maximum edit distance allowed for the pair."""
        return edit_limit(greatest(left["length"], right["length"]), self.percent)

    def fewest(self, left: Column, right: Column) -> Column:
        """Return a lower bound on the pair's edit distance."""
        return edit_distance_lower_bound(
            left["tally"], right["tally"], left["length"] - right["length"]
        )

    def allows(self, left: Column, right: Column) -> Column:
        """Return false if the fixed limit applies to the pair, or its lengths or histograms rule out a match."""
        limit = self.limit(left, right)
        length_diff = F.abs(left["length"] - right["length"])
        return (
            (limit > self.max_edits)
            & (length_diff <= limit)
            & (self.fewest(left, right) <= limit)
        )


def match_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    edit_percent: int = EDIT_PERCENT,
    every_link: bool = True,
    exact_distances: bool = True,
) -> LineMatches:
    """Link all pairs of distinct lines of at least ``min_chars`` characters that are within their edit limit.

    The limit is the greater of ``max_edits`` and ``edit_percent`` of the longer line's length, rounded down.
    Exact duplicates count as one line, so they are never expanded into pairs. If ``every_link`` is false,
    a line that matches earlier lines is linked to at least one of them, which identifies the same duplicates.
    If ``exact_distances`` is false, links are unchanged, but ``distance`` may lie between the true value and the limit.
    """
    if not 0 <= max_edits <= MAX_LIMIT or min_chars <= max_edits:
        raise ValueError(
            f"Allow 0 to {MAX_LIMIT} edits, and fewer than the shortest line has characters"
        )
    if edit_percent not in range(MAX_PERCENT + 1):
        raise ValueError(
            f"Allow edits in a whole percentage of a line, from 0 to {MAX_PERCENT}"
        )
    release_finished_work(docs.sparkSession)
    lines = bind_to_session(create_grid_session(docs.sparkSession), _split_lines(docs))
    line = col("line")
    length = col("length")
    has_fixed_limit = (length >= min_chars) & (
        edit_limit(length, edit_percent) <= max_edits
    )
    occurrences = snapshot(
        lines.select(
            *_POSITION_KEY,
            *LINE_KEY,
            "length",
            when(has_fixed_limit, line).alias("line"),
        )
    ).rows
    short_lines = occurrences.where(line.isNotNull())
    keys = segment_keys(line, length, max_edits)
    candidate_hashes = _find_lines_sharing_segment(
        short_lines.withColumn("keys", keys), max_edits
    )
    candidate_lines = _texts_of(candidate_hashes, short_lines, short_lines).drop(
        *_POSITION_KEY
    )
    texts = snapshot(
        candidate_lines.withColumns({"keys": keys, "sketch": bigram_sketch(line)})
    )
    distance = banded_distance(line, col("other_line"), max_edits)
    links = _verify_pairs(_candidates(texts.rows, max_edits), texts, distance)
    if edit_percent:
        min_match_length = math.ceil(100 * (max_edits + 1) / edit_percent) - (
            max_edits + 1
        )
        long_line_dfs = (
            df.where(length >= max(min_chars, min_match_length))
            for df in (lines, occurrences)
        )
        rule = _LongLineMatchRule(
            max_edits,
            edit_percent,
            bounded_distance if exact_distances else sufficient_edits,
        )
        links = links.union(_link_long_lines(*long_line_dfs, rule, every_link))
    return LineMatches(occurrences.drop("length", "line"), links)


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    removed_column: str | None = None,
    edit_percent: int = EDIT_PERCENT,
) -> DataFrame:
    """Remove lines from ``text`` that match an earlier line, listing their numbers in ``removed_column`` if given.

    Lines are split on ``\\n`` and numbered from 0. Two lines match if they are equal, or if both have at least
    ``min_chars`` characters and are within ``max_edits`` edits or ``edit_percent`` of the longer line's
    length, whichever is greater. Shorter lines must match exactly because a few edits change their meaning.

    Lines are ordered by ``doc_id`` (nulls last), then by line number. Different texts
    with the same id are ordered by hash, and duplicate rows are rewritten identically.

    All rows and their other columns are preserved, even if every line is removed. Blank lines are always kept.
    Text with no removed lines is unchanged, so null text stays null.
    """
    duplicates = match_lines(
        docs,
        max_edits,
        min_chars,
        edit_percent,
        every_link=False,
        exact_distances=False,
    ).repeats()
    removals = duplicates.groupBy(*ROW_KEY).agg(
        sort_array(collect_set("line_no")).alias("line_nos")
    )
    joined = left_join_lookup(docs, snapshot(removals), row_key())
    release_finished_work(docs.sparkSession)
    removed = joined["line_nos"]
    deduplicated_text = let(
        split("text", "\n"),
        lambda lines: array_join(remove_at_indices(lines, removed), "\n"),
    )
    text = when(removed.isNull(), col("text")).otherwise(deduplicated_text)
    report_columns = (
        {removed_column: coalesce(removed, array())} if removed_column else {}
    )
    return joined.with_columns(text=text, **report_columns)


def _split_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its position, ``LINE_KEY``, ``line`` and ``length``."""
    keyed = docs.select(*alias_columns(row_key()), "text")
    lines = keyed.select(
        *ROW_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    hash_columns = {
        "line_hash": xxhash64("line"),
        "line_crc": crc32(col("line").cast("binary")),
    }
    is_blank = ltrim("line", lit(" \t\v\f\r")) == ""
    return lines.where(~is_blank).withColumns(
        {**hash_columns, "length": F.length("line")}
    )


def _texts_of(
    hashes: MeasuredFrame, lines: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Return the first occurrence of each distinct line whose hash is in ``hashes``."""
    matched = lookup(
        apply_bloom_filter(lines, hashes, ["line_hash"]),
        hashes,
        ["line_hash"],
        "left_semi",
        occurrences,
    )
    earliest = F.min(struct(*_POSITION_KEY, "line", "length"))
    return (
        matched.groupBy(*LINE_KEY)
        .agg(earliest.alias("earliest"))
        .select(*LINE_KEY, "earliest.*")
    )


def _index_keys(max_edits: int) -> Column:
    return F.slice("keys", 1, max_edits + 1).alias("own_keys")


def _find_lines_sharing_segment(
    occurrences: DataFrame, max_edits: int
) -> MeasuredFrame:
    """Return the hashes of lines on either side of a segment index hit between different lines.

    The index keeps one line per key, so each probe has at most one match. The other lines with
    that key are still found, because every line also probes its own segments.
    """
    entries = occurrences.select(
        "line_hash", explode(_index_keys(max_edits)).alias("key")
    ).groupBy("key")
    index = snapshot(entries.agg(F.min("line_hash").alias("found")))
    probes = occurrences.select("line_hash", explode("keys").alias("key"))
    hits = lookup(probes, index, ["key"]).where("line_hash != found")
    return snapshot(
        hits.select(explode(array("line_hash", "found")).alias("line_hash")).distinct()
    )


def _split_hot_segments(texts: DataFrame, max_edits: int) -> DataFrame:
    """Split segment keys shared by many distinct lines into subkeys, using each line's class hashes."""
    key_counts = texts.select(explode("own_keys").alias("key")).groupBy("key").count()
    hot_keys = snapshot(
        key_counts.where(col("count") > _HOT_SEGMENT_THRESHOLD).select("key")
    )
    if not hot_keys.count:
        return texts
    affected = lookup(
        texts.select(*LINE_KEY, explode("keys").alias("key")),
        hot_keys,
        ["key"],
        "left_semi",
    )
    with_hot_keys = texts.join(
        affected.groupBy(*LINE_KEY).agg(collect_set("key").alias("crowded")),
        LINE_KEY,
        "left",
    )
    hashes = when(col("crowded").isNotNull(), class_hashes(col("line"), max_edits))
    with_hashes = snapshot(with_hot_keys.withColumn("hashes", hashes).drop("line")).rows

    def split_key(key: Column) -> Column:
        subkeys = transform("hashes", lambda class_hash: xxhash64(key, class_hash))
        return when(array_contains("crowded", key), subkeys).otherwise(array(key))

    return with_hashes.withColumns(
        {name: flatten(transform(name, split_key)) for name in ("keys", "own_keys")}
    )


def _candidates(texts: DataFrame, max_edits: int) -> MeasuredFrame:
    """Return pairs that share a key and have similar sketches. The join salts remaining hot keys on both sides."""
    columns = [*LINE_KEY, "length", "sketch"]
    keyed = _split_hot_segments(texts.select("*", _index_keys(max_edits)), max_edits)
    probes = keyed.select(*columns, explode(array_distinct("keys")).alias("key"))
    index = keyed.select(
        *(col(name).alias(f"other_{name}") for name in columns),
        explode("own_keys").alias("key"),
    )
    is_ordered = array("other_length", *OTHER_LINE_KEY) < array("length", *LINE_KEY)
    may_match = sketches_may_match(col("sketch"), col("other_sketch"), max_edits)
    pairs = repartition_join(probes, index, "key").where(may_match & is_ordered)
    return snapshot(pairs.select(*LINE_KEY, *OTHER_LINE_KEY).distinct())


def _link_long_lines(
    lines: DataFrame, occurrences: DataFrame, rule: _LongLineMatchRule, every_link: bool
) -> DataFrame:
    """Link lines to earlier matches, for pairs whose percentage-based edit limit exceeds the fixed limit.

    Each line is first compared with its best candidate. Unless ``every_link`` is set, only lines that do not
    match it search their clusters, which avoids an all-pairs comparison among near-duplicates.
    """
    ranked = _deduplicate_frequent_lines(lines, occurrences).withColumn(
        "rank", expr("row_id + line_no / (line_no + 1)")
    )
    grid = SegmentGrid.fit(occurrences, rule.percent)
    hits = _materialize_union(
        _find_segment_hits(windows, segments, rule.percent)
        for windows, segments in grid.sides(ranked, ranked)
    )
    members = _assign_clusters(hits)
    with_sizes = lookup(
        members,
        snapshot(members.groupBy("owner").agg(F.sum("length").alias("chars"))),
        ["owner"],
    )
    clusters = sort_array(collect_list(struct("chars", "owner")), asc=False)
    line_clusters = snapshot(
        with_sizes.groupBy("line_hash").agg(clusters.alias("crowds"))
    )
    candidate_lines = _texts_of(line_clusters.select("line_hash"), lines, occurrences)
    metadata = struct(
        "length",
        struct(*_POSITION_KEY).alias("place"),
        char_histogram(col("line")).alias("tally"),
    )
    texts = snapshot(candidate_lines.select(*LINE_KEY, "line", metadata.alias("facts")))

    best_pairs = snapshot(_select_best_candidates(hits, texts, rule))
    links = _verify_pairs(
        best_pairs, texts, rule.measure(col("line"), col("other_line"), col("limit"))
    )
    needs_search = lit(every_link) | col("distance").isNull()
    search_state = snapshot(
        texts.rows.join(line_clusters.rows, "line_hash")
        .join(best_pairs.rows, LINE_KEY, "left")
        .join(links.drop(*OTHER_LINE_KEY), LINE_KEY, "left")
        .select(
            *LINE_KEY,
            "facts",
            "crowds",
            array(*OTHER_LINE_KEY).alias("tried"),
            needs_search.alias("is_open"),
        )
    )
    all_probes, targets = _split_clusters_into_blocks(search_state.rows)
    probes = _filter_with_candidates(all_probes, targets, rule)
    if not probes.count:
        return links
    block_links = _find_links_in_blocks(
        probes,
        _filter_with_candidates(targets, probes.rows, rule),
        texts,
        rule,
        every_link,
    )
    return links.union(
        _materialize_union([block_links]).where("distance IS NOT NULL").distinct()
    )


def _deduplicate_frequent_lines(lines: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Keep frequent lines only in their first document to avoid skew, as all copies would go to the same task."""
    line_counts = occurrences.groupBy(*LINE_KEY).agg(
        F.min("row_id").alias("first_id"), count("*").alias("times")
    )
    frequent_lines = snapshot(
        line_counts.where(col("times") > _FREQUENT_LINE_THRESHOLD).drop("times")
    )
    return lookup(lines, frequent_lines, LINE_KEY, "left", occurrences).where(
        "first_id IS NULL OR row_id = first_id"
    )


def _find_segment_hits(
    windows: DataFrame, segments: DataFrame, percent: int
) -> DataFrame:
    """Pair lines with the earliest ``owner`` of each segment they contain, counting matching windows as ``shared``.

    A window counts only if its line length and ``lead`` prefix may be compatible with some owner. Later owners
    are still found, because every line also contains its own segments.
    """
    second_mask, *first_masks = prefix_masks(col("lead"))
    owners = segments.groupBy("part", "key").agg(
        min_by("line_hash", "rank").alias("owner"),
        F.min("rank").alias("owner_rank"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
        bit_or(first_masks[0]).alias("firsts"),
        bit_or(second_mask).alias("seconds"),
    )
    missing_bits = [
        second_mask.bitwiseAND(bitwise_not("seconds")),
        *(m.bitwiseAND(bitwise_not("firsts")) for m in first_masks),
    ]
    prefix_may_match = reduce(operator.or_, (bits == 0 for bits in missing_bits))
    length = col("length")
    length_in_range = length.between(
        col("shortest"), col("longest") + edit_limit(length, percent)
    )
    return (
        meet(windows, owners)
        .where(expr("line_hash != owner") & length_in_range & prefix_may_match)
        .groupBy("part", "line_hash", "owner", "length")
        .agg(count("*").alias("shared"), expr("every(rank > owner_rank) AS is_later"))
        .drop("part")
    )


def _assign_clusters(hits: DataFrame) -> DataFrame:
    """Assign lines, with their approximate ``length``, to clusters keyed by ``owner``. Matching lines share a cluster.

    Near-duplicates are segmented at different offsets, so they all join each other's clusters. Each cluster is merged
    into the lowest-keyed cluster in which its owner has many matching windows. Merging never separates two lines.
    """

    def aggregate_members(rows: DataFrame) -> DataFrame:
        aggregations = [
            F.min("length").alias("length"),
            F.sum("shared").alias("shared"),
        ]
        return snapshot(rows.groupBy("line_hash", "owner").agg(*aggregations)).rows

    members = aggregate_members(hits.union(hits.withColumn("line_hash", col("owner"))))
    for _ in range(_MERGE_ROUNDS):
        variants = members.where(
            f"shared >= {_VARIANT_WINDOW_THRESHOLD} AND owner < line_hash"
        )
        merges = snapshot(
            variants.groupBy("line_hash").agg(F.min("owner")).toDF("owner", "target")
        )
        if not merges.count:
            break
        members = aggregate_members(
            lookup(members, merges, ["owner"], "left").withColumn(
                "owner", coalesce("target", "owner")
            )
        )
    return members


def _materialize_union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Materialize DataFrames sequentially and union them, releasing working memory after each one."""
    materialized = []
    for df in dfs:
        materialized.append(snapshot(df).rows)
        release_finished_work(df.sparkSession)
    return reduce(DataFrame.union, materialized)


def _select_best_candidates(
    hits: DataFrame, texts: MeasuredFrame, rule: _LongLineMatchRule
) -> DataFrame:
    """Pair lines with their top owners by shared windows, then keep each later line's closest pair by histogram."""
    hit_counts = hits.groupBy("line_hash", "owner", "is_later").agg(
        F.sum("shared").alias("shared")
    )
    rank_window = Window.partitionBy("line_hash").orderBy(
        desc("is_later"), desc("shared"), "owner"
    )
    top_owners = hit_counts.withColumn(
        "position", row_number().over(rank_window)
    ).where(col("position") <= _MAX_CANDIDATE_OWNERS)
    pairs = snapshot(
        top_owners.selectExpr("line_hash", "owner AS other_line_hash")
    ).rows
    metadata = texts.rows.drop("line")
    left = col("facts")
    right = col("other_facts")
    key_pairs = zip([*LINE_KEY, *OTHER_LINE_KEY], [*OTHER_LINE_KEY, *LINE_KEY])
    ordered_keys = [
        when(left["place"] > right["place"], col(name))
        .otherwise(col(swapped))
        .alias(name)
        for name, swapped in key_pairs
    ]
    return (
        _join_pair_lines(pairs, metadata, metadata, ["line_hash"])
        .where(rule.allows(left, right))
        .select(
            *ordered_keys,
            rule.fewest(left, right).alias("fewest"),
            rule.limit(left, right).alias("limit"),
        )
        .groupBy(*LINE_KEY)
        .agg(F.min(struct("fewest", *OTHER_LINE_KEY, "limit")).alias("best"))
        .select(*LINE_KEY, "best.*")
    )


def _split_clusters_into_blocks(search_state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split clusters into task-sized blocks and return the probe and target rows.

    An ``is_open`` line is a probe (``seeker``) in all blocks of a cluster. Every line is a target (``other``) in one.
    """
    num_blocks = ceil(col("chars") / _CHARS_OF_A_BLOCK)
    members = search_state.withColumn(
        "main", F.slice("crowds.owner", 1, _MAX_PRIMARY_CLUSTERS)
    ).select("*", inline("crowds"))
    probes = members.where("is_open").withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    targets = members.withColumn("block", pmod("line_hash", num_blocks))
    return (
        probes.select(
            *_BLOCK_KEY, struct(*LINE_KEY, "facts", "main", "tried").alias("seeker")
        ),
        targets.select(*_BLOCK_KEY, struct(*LINE_KEY, "facts", "main").alias("other")),
    )


def _is_candidate(
    probe: Column, target: Column, cluster: Column, rule: _LongLineMatchRule
) -> Column:
    """Check that ``target`` precedes ``probe``, has not been compared with it, and may match.

    Lines that share primary clusters are compared only in the largest one.
    """
    is_earlier = target["facts"]["place"] < probe["facts"]["place"]
    largest_shared = get(array_intersect(probe["main"], target["main"]), 0)
    is_assigned_cluster = coalesce(largest_shared, cluster) == cluster
    is_new_pair = probe["tried"] != array(*(target[name] for name in LINE_KEY))
    return (
        is_earlier
        & rule.allows(probe["facts"], target["facts"])
        & is_new_pair
        & is_assigned_cluster
    )


def _filter_with_candidates(
    rows: DataFrame, other_rows: DataFrame, rule: _LongLineMatchRule
) -> MeasuredFrame:
    """Keep probes or targets that form a candidate pair in their block. The semi join avoids materializing pairs."""
    same_block = [col(f"rows.{name}") == col(f"among.{name}") for name in _BLOCK_KEY]
    is_candidate = _is_candidate(col("seeker"), col("other"), col("rows.owner"), rule)
    return snapshot(
        rows.alias("rows").join(
            other_rows.alias("among"), [*same_block, is_candidate], "left_semi"
        )
    )


def _find_links_in_blocks(
    probes: MeasuredFrame,
    targets: MeasuredFrame,
    texts: MeasuredFrame,
    rule: _LongLineMatchRule,
    every_link: bool,
) -> DataFrame:
    """Compare each probe with its blocks' targets, stopping at a block's first match unless ``every_link`` is set."""
    probe = col("seeker")
    num_partitions = shuffle_partitions(texts.rows.sparkSession)

    def join_texts(lines: MeasuredFrame, name: str) -> DataFrame:
        flattened = lines.rows.select(*_BLOCK_KEY, f"{name}.*").join(
            _needed(texts, lines, f"{name}.line_hash"), LINE_KEY
        )
        return flattened.select(
            *_BLOCK_KEY, struct(*flattened.drop(*_BLOCK_KEY).columns).alias(name)
        ).repartition(num_partitions, *_BLOCK_KEY)

    def add_link(links: Column, target: Column) -> Column:
        def append_if_match(distance: Column) -> Column:
            link = struct(
                *(target[name].alias(f"other_{name}") for name in LINE_KEY),
                distance.alias("distance"),
            )
            return when(distance >= 0, concat(links, array(link))).otherwise(links)

        distance_args = [
            probe["line"],
            target["line"],
            rule.limit(probe["facts"], target["facts"]),
        ]
        edits = rule.measure(*distance_args)
        # Few of these pairs match, so the fast paths for near-duplicates only pay off on long lines.
        is_short = probe["facts"]["length"] <= _MAX_FULL_COMPARE_CHARS
        edits = when(is_short, call_function("levenshtein", *distance_args)).otherwise(
            edits
        )
        should_compare = (lit(every_link) | (size(links) == 0)) & _is_candidate(
            probe, target, col("owner"), rule
        )
        return when(should_compare, let(edits, append_if_match)).otherwise(links)

    blocks = (
        join_texts(targets, "other")
        .groupBy(*_BLOCK_KEY)
        .agg(sort_array(collect_list("other")).alias("others"))
    )
    empty_links = array().cast(
        "array<struct<other_line_hash: bigint, other_line_crc: bigint, distance: int>>"
    )
    block_links = aggregate("others", empty_links, add_link).alias("links")
    compared = (
        join_texts(probes, "seeker")
        .join(blocks.hint("merge"), _BLOCK_KEY)
        .select("seeker.*", block_links)
    )
    return compared.select(*LINE_KEY, inline_outer("links"))


def _needed(texts: MeasuredFrame, by: MeasuredFrame, column: str) -> DataFrame:
    """Filter texts to the hashes in ``column`` of ``by`` without a shuffle. May keep Bloom filter false positives."""
    lines = texts.rows.select(*LINE_KEY, "line")
    hashes = by.select(col(column).alias("line_hash"))
    if fits_broadcast(hashes):
        return lookup(lines, hashes, ["line_hash"], "left_semi")
    return apply_bloom_filter(lines, hashes, ["line_hash"])


def _join_pair_lines(
    pairs: DataFrame, lines: DataFrame, others: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join ``lines`` to one side of each pair and ``others``, with columns prefixed ``other_``, to the other.

    Uses shuffle joins, because broadcasting would collect two more copies of the lines in one process per call.
    """
    renamed = others.toDF(*(f"other_{name}" for name in others.columns))
    with_lines = shuffled_lookup(pairs, lines, join_keys)
    return shuffled_lookup(
        with_lines, renamed, [f"other_{name}" for name in join_keys], keys_from=pairs
    )


def _verify_pairs(
    pairs: MeasuredFrame, texts: MeasuredFrame, distance: Column
) -> DataFrame:
    paired = _join_pair_lines(
        pairs.rows,
        _needed(texts, pairs, "line_hash"),
        _needed(texts, pairs, "other_line_hash"),
        LINE_KEY,
    )
    # Materialize the distances before filtering so Spark does not compute them twice.
    return _materialize_union(
        [paired.select(*LINE_KEY, *OTHER_LINE_KEY, distance.alias("distance"))]
    ).where("distance IS NOT NULL")
