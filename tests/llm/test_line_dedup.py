import functools
import itertools
import random
import time

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, collect_set, lit

from batchmine.llm import edit_distance, line_dedup, queries
from batchmine.llm.edit_distance import (
    banded_distance,
    bigram_sketch,
    class_hashes,
    segment_keys,
    sketches_may_match,
)
from batchmine.llm.line_dedup import match_lines, remove_repeated_lines
from batchmine.llm.segment_grid import SegmentGrid
from batchmine.plans.sessions import create_isolated_session
from batchmine.plans.settings import ROWS_PER_TASK, SHUFFLE_PARTITIONS
from tests.llm.samples import CONFLICTING_COLUMNS, EDGE_CASE_DOCUMENTS, generate_text
from tests.support import assert_same_rows, temporary_settings


@functools.cache
def levenshtein(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(other):
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def apply_random_edits(rng, text, num_edits, alphabet="abé😀 "):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def rowwise_levenshtein(one, other):
    """Compute the Levenshtein distance, vectorizing each row of the full DP table."""
    code_points = np.array([ord(char) for char in other])
    row = offsets = np.arange(len(other) + 1)
    for i, a in enumerate(one, 1):
        from_prev_row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(a)))
        )
        row = np.minimum.accumulate(from_prev_row - offsets) + offsets
    return row[-1]


def max_edit_distance(one, other, percent=5):
    return max(2, max(len(one), len(other)) * percent // 100)


def are_near_duplicates(one, other, percent=5):
    limit = max_edit_distance(one, other, percent)
    is_comparable = (
        min(len(one), len(other)) >= 24 and abs(len(one) - len(other)) <= limit
    )
    return is_comparable and rowwise_levenshtein(one, other) <= limit


def deduplicate_lines(rows, max_edits, min_chars):
    def is_duplicate(one, other):
        is_comparable = (
            min(len(one), len(other)) >= min_chars
            and abs(len(one) - len(other)) <= max_edits
        )
        return one == other or is_comparable and levenshtein(one, other) <= max_edits

    seen, result = set(), []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(is_duplicate(line, other) for other in seen):
                retained_lines.append(line)
            seen |= {line} if line.strip() else set()
        result.append((doc_id, "\n".join(retained_lines)))
    return result


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_banded_distance_matches_levenshtein_and_filters_have_no_false_negatives(
    table, limit
):
    rng = random.Random(limit)
    bases = [
        "".join(rng.choices("abé😀\ufeff", k=rng.choice([0, 1, 3, 8, 40])))
        for _ in range(1500)
    ]
    pairs = [
        sorted([base, apply_random_edits(rng, base, rng.randint(0, 5))], key=len)
        for base in bases
    ]
    short, long = col("short"), col("long")
    short_keys = F.slice(segment_keys(short, F.length(short), limit), 1, limit + 1)
    passes_filters = (
        (
            (F.length(short) <= limit)
            | arrays_overlap(short_keys, segment_keys(long, F.length(long), limit))
        )
        & sketches_may_match(bigram_sketch(short), bigram_sketch(long), limit)
        & arrays_overlap(class_hashes(short, limit), class_hashes(long, limit))
    )
    distance_cols = [
        banded_distance(short, long, limit),
        banded_distance(long, short, limit),
    ]
    results = table("short string, long string", pairs).select(
        "*", *distance_cols, passes_filters
    )
    for one, other, forward, backward, is_candidate in results.collect():
        distance = levenshtein(one, other)
        assert forward == backward == (distance if distance <= limit else None), (
            one,
            other,
        )
        assert is_candidate or distance > limit, (one, other)


def test_chunked_comparison_accepts_exactly_the_pairs_within_limit(table):
    # Synthetic lines, deliberately corrupted with scattered edits, a deleted block or a moved block.
    rng, rows = random.Random(4), []
    for seed in range(150):
        base = (generate_text(seed, 200) if seed % 3 else "la 😀\ufeff " * 200)[
            : rng.choice([0, 60, 210, 500, 1100])
        ]
        edited = apply_random_edits(rng, base, rng.randint(0, 40), "abé😀\ufeff ")
        other = rng.choice(
            [edited, edited, edited[:100] + edited[160:], edited[40:] + edited[:40]]
        )
        distance = int(rowwise_levenshtein(base, other))
        limits = {max(distance - 1, 0), distance, distance + 20}
        rows += [
            (*pair, limit, distance)
            for pair in [(base, other), (other, base)]
            for limit in limits
        ]
    edits = edit_distance.sufficient_edits(col("one"), col("other"), col("limit"))
    pairs = table("one string, other string, limit int, distance int", rows)
    for one, _, limit, distance, num_edits, histogram in pairs.select(
        "*", edits, edit_distance.char_histogram(col("one"))
    ).collect():
        assert num_edits is None if distance > limit else distance <= num_edits <= limit
        assert histogram == [
            sum(ord(char) % 16 == bucket for char in one) for bucket in range(16)
        ]


def test_long_line_with_scattered_edits_is_compared_in_linear_time(table):
    # A synthetic line, deliberately corrupted. Comparing it without chunking takes over 100 billion steps.
    line = generate_text(11, 70_000)
    edited = "#".join(line[pos : pos + 500] for pos in range(0, len(line), 500))
    edits = edit_distance.sufficient_edits(
        col("one"), col("other"), lit(len(line) // 20)
    )
    start_time = time.monotonic()
    assert table("one string, other string", [(line, edited)]).select(edits).first()[
        0
    ] >= edited.count("#")
    assert time.monotonic() - start_time < 60


def test_removals_and_links_match_brute_force_on_dense_cluster(documents, as_if_huge):
    rng = random.Random(1)
    prefix = "the same long opening of many lines"
    lines = [prefix + "".join(rng.choices("abcde", k=5)) for _ in range(90)]
    lines += [
        apply_random_edits(rng, generate_text(seed % 8, 5), rng.randint(0, 4))
        for seed in range(70)
    ]
    lines += ["ok", "oh", "ok", "", " "] * 2
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)]

    assert_same_rows(
        remove_repeated_lines(documents(rows)).select("doc_id", "text"),
        deduplicate_lines(rows, 2, 24),
    )
    distances = (
        levenshtein(*pair)
        for pair in itertools.combinations(
            {line for line in lines if len(line) >= 24}, 2
        )
    )
    assert_same_rows(
        match_lines(documents(rows)).links.select("distance"),
        [(d,) for d in distances if d <= 2],
    )


def test_long_line_is_removed_with_one_changed_word_but_kept_with_many(documents):
    # The lines and their edits are synthetic.
    words = generate_text(1, 60).split()
    original, one_changed, many_changed = (
        " ".join(words[:30] + ["changed"] * n + words[30 + n :]) for n in (0, 1, 12)
    )
    result = remove_repeated_lines(
        documents([(1, original), (2, f"title\n{one_changed}"), (3, many_changed)])
    )
    assert_same_rows(
        result.select("doc_id", "text"),
        [(1, original), (2, "title"), (3, many_changed)],
    )


@pytest.mark.parametrize("percent", [5, 20])
def test_lines_near_relative_edit_limit_match_brute_force(
    documents, as_if_huge, percent
):
    # Synthetic lines, deliberately corrupted with edit counts at and just above the limit.
    rng, lines = random.Random(percent), set()
    for length in (24, 56, 57, 59, 60, 71, 80, 100, 160, 341):
        base = (generate_text(length, 90) if length != 80 else "la 😀 " * 20)[:length]
        for num_edits in range(length * percent // 100, length * percent // 100 + 3):
            positions = {
                (2 * n + 1) * length // (2 * num_edits) for n in range(num_edits)
            }
            for replacement in ("", "#", "{}😀"):
                lines.add(
                    "".join(
                        replacement.format(char) if pos in positions else char
                        for pos, char in enumerate(base)
                    )
                )
            lines |= {
                base,
                base[num_edits:],
                "#" * num_edits + base,
                apply_random_edits(rng, base, num_edits),
            }
    rows = list(enumerate(rng.sample(sorted(lines), len(lines))))
    matching_pairs = [
        (one, other)
        for (_, one), (_, other) in itertools.combinations(rows, 2)
        if are_near_duplicates(one, other, percent)
    ]
    duplicates = {later for _, later in matching_pairs}

    result = remove_repeated_lines(documents(rows), edit_percent=percent)
    assert_same_rows(
        result.select("doc_id", "text"),
        [(n, "" if line in duplicates else line) for n, line in rows],
    )
    links = match_lines(documents(rows), edit_percent=percent).links
    assert_same_rows(
        links.select("distance"), [(levenshtein(*pair),) for pair in matching_pairs]
    )


def test_long_lines_are_matched_in_small_grid_cells_without_materializing_windows(
    spark, documents, as_if_huge, results_of
):
    # Synthetic lines, deliberately corrupted with edit counts around the limit.
    rng = random.Random(2)
    bases = [generate_text(length, 300)[:length] for length in (70, 200, 330, 700)]
    lines = {
        apply_random_edits(rng, base, rng.randint(1, len(base) // 16))
        for base in bases
        for _ in range(12)
    } | set(bases)
    rows = list(enumerate(rng.sample(sorted(lines), len(lines))))
    duplicates = {
        later
        for (_, earlier), (_, later) in itertools.combinations(rows, 2)
        if are_near_duplicates(earlier, later)
    }

    snapshots = results_of(line_dedup, "snapshot")
    with temporary_settings(spark, {ROWS_PER_TASK: "10"}):
        result = remove_repeated_lines(documents(rows))
    assert_same_rows(
        result.select("doc_id", "text"),
        [(n, "" if line in duplicates else line) for n, line in rows],
    )
    assert (
        duplicates
        and max(snapshot.count for snapshot in snapshots) < sum(map(len, lines)) / 10
    )


def make_grid_join_sides(spark, num_lines):
    """Build the segment grid join inputs for synthetic lines of 384 characters each."""
    columns = [
        "id AS line_hash",
        "repeat(sha2(string(id), 512), 3) AS line",
        "384 AS length",
        "id AS rank",
    ]
    lines = spark.range(num_lines).selectExpr(*columns)
    return list(SegmentGrid.fit(lines, 5).sides(lines, lines))


def test_chunks_per_line_stay_constant_as_corpus_and_partitions_scale(
    spark, results_of
):
    chunk_dfs = results_of(SegmentGrid, "_pieces")
    counts = []
    for scale in (1, 5):
        chunk_dfs.clear()
        session = create_isolated_session(spark, {SHUFFLE_PARTITIONS: 2 * scale})
        make_grid_join_sides(session, 2000 * scale)
        counts.append(sum(df.count() for df in chunk_dfs))
    assert counts[1] == 5 * counts[0]


def test_band_exceeding_task_size_generates_windows_once(spark):
    session = create_isolated_session(spark, {ROWS_PER_TASK: 200})
    small, large = (
        make_grid_join_sides(session, num_lines) for num_lines in (300, 900)
    )
    assert sum(windows.count() for windows, _ in large) == 3 * sum(
        windows.count() for windows, _ in small
    )
    assert all(
        row["count"] < 300
        for _, segments in large
        for row in segments.groupBy("part").count().collect()
    )


def test_completed_steps_release_memory_and_result_stays_readable(
    documents, results_of
):
    releases = results_of(line_dedup, "release_finished_work")
    result = remove_repeated_lines(
        documents([(1, generate_text(1, 30)), (2, generate_text(1, 30))])
    )
    assert len(releases) >= 4
    assert_same_rows(
        result.select("doc_id", "text"), [(1, generate_text(1, 30)), (2, "")]
    )


def test_skips_remaining_candidates_when_best_candidate_matches(documents):
    # A synthetic line, deliberately corrupted at a different position in each copy.
    base = generate_text(3, 200)[:400]
    rows = [(n, f"{base[: 19 * n]}###{base[19 * n + 3 :]}") for n in range(20)]
    assert match_lines(documents(rows), every_link=False).links.count() == len(rows) - 1


def test_repetitive_lines_join_once_per_shared_segment(documents, results_of):
    # Synthetic lines with the same repetitive prefix. Only the last is a near duplicate.
    lines = ["la " * 200 + generate_text(seed, 60)[:150] for seed in range(12)]
    rows = list(enumerate([*lines, lines[5] + "#"]))
    joined_dfs = results_of(line_dedup, "meet")
    assert_same_rows(
        remove_repeated_lines(documents(rows)).select("doc_id", "text"),
        [*rows[:-1], (12, "")],
    )
    assert max(df.count() for df in joined_dfs) < 2 * sum(map(len, lines))


def test_text_is_not_fetched_for_spurious_segment_matches(documents, results_of):
    # Synthetic lines of random letters plus a phrase that is a segment of the first line and slightly offset in the rest.
    rng = random.Random(5)
    noise = [
        ("".join(rng.choices("abcdefghijklmnop", k=183)), pos)
        for pos in (85, 83, 84, 86, 87, 88, 89)
    ]
    rows = list(
        enumerate(f"{line[:pos]}and one of others{line[pos:]}" for line, pos in noise)
    )
    fetched_dfs = results_of(line_dedup, "_texts_of")
    assert match_lines(documents(rows)).links.count() == 0
    assert fetched_dfs and not any(df.count() for df in fetched_dfs)


def test_cluster_just_above_edit_limit_is_compared_without_materializing_pairs(
    documents, results_of, monkeypatch
):
    # A synthetic line, deliberately corrupted by permuting its suffix. Only the last copy is a near duplicate.
    monkeypatch.setattr(line_dedup, "_CHARS_OF_A_BLOCK", 10_000, raising=False)
    rng = random.Random(6)
    suffix_chars = [chr(0x4E00 + n) for n in range(40)]
    lines = [
        generate_text(3, 200)[:160] + "".join(rng.sample(suffix_chars, 40))
        for _ in range(300)
    ]
    snapshots = results_of(line_dedup, "snapshot")
    matches = match_lines(
        documents(list(enumerate([*lines, lines[150][:-1]]))), every_link=False
    )
    assert_same_rows(
        matches.repeats().select("row_id", "original.row_id"), [(300, 150)]
    )
    assert max(snapshot.count for snapshot in snapshots) < 30 * len(lines)


def test_window_scan_of_periodic_text_stops_after_one_period(spark):
    # A synthetic line that repeats two words.
    columns = [
        "id AS line_hash",
        "repeat('so on ', 1000) AS line",
        "6000 AS length",
        "id AS rank",
    ]
    lines = spark.range(1).selectExpr(*columns)
    assert (
        sum(
            windows.count()
            for windows, _ in SegmentGrid.fit(lines, 5).sides(lines, lines)
        )
        < 300
    )


@pytest.mark.parametrize("percent", [5, 25])
def test_lines_within_edit_limit_share_cluster_regardless_of_edit_positions(
    table, percent
):
    # Synthetic lines, some periodic, deliberately corrupted at evenly spaced or random positions.
    rng, pairs = random.Random(percent), []
    for _ in range(600):
        length, alphabet = rng.choice([60, 61, 79, 120, 333, 420, 900]), "abcdefghé語😀"
        base = (
            "".join(rng.choices(alphabet, k=rng.choice([9, length, length]))) * length
        )[:length]
        num_edits, step = length * percent // 100, rng.randint(1, 100 // percent)
        evenly_spaced = [
            (rng.choice([0, length // 2]) * (step % 2) + n * step) % length
            for n in range(num_edits)
        ]
        positions = rng.choice(
            [
                evenly_spaced,
                [length - 1 - pos for pos in evenly_spaced],
                rng.sample(range(length), num_edits),
            ]
        )
        replacements = rng.choice([[""], ["#"], ["#{}"], ["{}#"], ["", "#", "#{}"]])
        edited = "".join(
            rng.choice(replacements).format(char) if pos in positions else char
            for pos, char in enumerate(base)
        )
        pairs.append((base, edited))
    rows = [(n, line, len(line), n) for n, line in enumerate(itertools.chain(*pairs))]
    lines = table("line_hash bigint, line string, length int, rank int", rows)
    ((windows, segments),) = SegmentGrid.fit(lines, percent).sides(lines, lines)
    members = line_dedup._assign_clusters(
        line_dedup._materialize_union(
            [line_dedup._find_segment_hits(windows, segments, percent)]
        )
    )
    clusters = dict(members.groupBy("line_hash").agg(collect_set("owner")).collect())
    assert all(
        set(clusters[2 * n]) & set(clusters[2 * n + 1]) for n in range(len(pairs))
    )


def test_only_compared_texts_are_shuffled(documents, results_of):
    # Synthetic lines with the same prefix and very different suffixes. Only the last is a near duplicate.
    lines = [generate_text(3, 200)[:150] + letter * 50 for letter in "abcdefghijkl"]
    shuffled_dfs = results_of(line_dedup, "_needed")
    assert (
        match_lines(documents(list(enumerate([*lines, lines[0] + "#"])))).links.count()
        == 1
    )
    assert sum(df.count() for df in shuffled_dfs) == 2


def test_paragraph_is_shuffled_in_few_chunks(spark, results_of):
    chunk_dfs = results_of(SegmentGrid, "_pieces")
    make_grid_join_sides(spark, 100)
    assert sum(df.count() for df in chunk_dfs) <= 3 * 100


def test_texts_and_histograms_are_never_broadcast(documents, results_of):
    # Synthetic lines, each followed by a deliberately corrupted copy.
    short = generate_text(5, 30)[:40]
    long = generate_text(6, 90)[:200]
    broadcast_dfs = results_of(F, "broadcast")
    result = remove_repeated_lines(
        documents([(1, f"{short}\n{long}"), (2, f"{short}#\n{long}#")])
    )
    assert_same_rows(
        result.select("doc_id", "text"), [(1, f"{short}\n{long}"), (2, "")]
    )
    assert broadcast_dfs and not any(
        {"line", "other_line", "tally"} & set(df.columns) for df in broadcast_dfs
    )


@pytest.mark.parametrize("edit_percent", [0, 5])
def test_deduplicates_lines_in_edge_case_documents(documents, edit_percent):
    long_line = generate_text(10, 30_000)
    docs = documents(
        [*EDGE_CASE_DOCUMENTS, (12, f"x{long_line}x"), (13, f"yyy{long_line[3:]}y")]
    )
    result = remove_repeated_lines(
        docs, removed_column="removed", edit_percent=edit_percent
    )
    assert result.columns == [*docs.columns, "removed"]
    expected_changes = {
        (None, generate_text(7, 80)): ("", [0]),
        (-(2**63), "same line\nsame line\n\n\nsame line"): ("same line\n\n", [1, 4]),
        (2**63 - 1, long_line): ("", [0]),
        (12, f"x{long_line}x"): ("", [0]),
        (13, f"yyy{long_line[3:]}y"): (
            ("", [0]) if edit_percent else (f"yyy{long_line[3:]}y", [])
        ),
    }
    expected = [
        (
            row.doc_id,
            *expected_changes.get(row[:2], (row.text, [])),
            *CONFLICTING_COLUMNS,
        )
        for row in docs.collect()
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.removed, *row[5:-1]) for row in result.collect()],
        expected,
    )


def test_handles_empty_input_and_rejects_invalid_limits(documents):
    assert remove_repeated_lines(documents([])).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_lines(documents([]), max_edits=3, min_chars=3)


def test_query_removes_exactly_the_lines_with_an_earlier_match(spark, data_dir):
    corpus_dir = data_dir / "sf0.001"
    lines = duckdb.sql(rf"""
        WITH lines AS (
            SELECT * FROM (
                SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS line_no
                FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM '{corpus_dir}/documents.parquet')
            ) WHERE regexp_matches(line, '\S')
        )
        SELECT doc_id, line_no, line FROM lines ORDER BY doc_id, line_no
    """).fetchall()
    duplicates, seen = set(), {}
    for doc_id, line_no, line in lines:
        ngrams = {line[pos : pos + 6] for pos in range(len(line) - 5)}
        similar_length = (
            other
            for other in seen
            if abs(len(line) - len(other)) <= max_edit_distance(line, other)
        )
        # A single edit affects at most six character 6-grams.
        candidates = (
            other
            for other in similar_length
            if len(ngrams - seen[other]) <= 6 * max_edit_distance(line, other)
        )
        if line in seen or any(
            are_near_duplicates(line, other) for other in candidates
        ):
            duplicates.add((doc_id, line_no))
        seen[line] = ngrams
    result = queries.deduplicated_lines(spark, str(corpus_dir)).collect()
    assert (
        duplicates
        and {(row.doc_id, line_no) for row in result for line_no in row.removed_lines}
        == duplicates
    )
