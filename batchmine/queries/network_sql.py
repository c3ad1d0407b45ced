"""DuckDB reference SQL for the network queries, run against the same input tables."""

_GRAPH_CTES = """
edges AS (SELECT src, dst, sign_text IS NOT DISTINCT FROM '+1' AS is_friend, created_at FROM signed_edges),
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)"""

_DEGREE_CTES = f"""{_GRAPH_CTES},
ends AS (SELECT 'out' AS direction, src AS id, is_friend FROM edges UNION ALL SELECT 'in', dst, is_friend FROM edges)"""

_TRIANGLE_CTES = f"""{_GRAPH_CTES},
links AS (
    SELECT least(src, dst) AS low, greatest(src, dst) AS high, (NOT bool_and(is_friend))::INTEGER AS foe
    FROM edges WHERE src <> dst GROUP BY ALL
),
triangles AS (
    SELECT [a.low, a.high, b.high] AS corners, a.foe + b.foe + c.foe AS foe_links
    FROM links a JOIN links b ON b.low = a.high JOIN links c ON c.low = a.low AND c.high = b.high
)"""

_EDGE_LINE_CTES = r"""
split AS (SELECT *, regexp_split_to_array(regexp_replace(line_text, '[ \t,]+$', ''), '[ \t,]') AS f FROM edge_lines),
numbered AS (
    SELECT *, if(regexp_full_match(f[1], '[+-]?\d+'), try_cast(f[1] AS BIGINT), NULL) AS src,
              if(regexp_full_match(f[2], '[+-]?\d+'), try_cast(f[2] AS BIGINT), NULL) AS dst
    FROM split
),
parsed AS (
    SELECT *, CASE WHEN line_text IS NULL OR regexp_matches(line_text, '[\r\n]') THEN 'malformed'
                   WHEN starts_with(line_text, '%') THEN 'comment'
                   WHEN src IS NULL OR dst IS NULL THEN 'malformed'
                   WHEN len(f) > 2 THEN 'signed' ELSE 'unsigned' END AS kind
    FROM numbered
)"""

EDGES_FROM_LINES = f"WITH {_EDGE_LINE_CTES} SELECT src, dst FROM parsed WHERE kind IN ('signed', 'unsigned')"

SIGNED_EDGES_FROM_LINES = f"""
WITH {_EDGE_LINE_CTES} SELECT line_id, src, dst, f[3] = '+1' AS is_friend FROM parsed WHERE kind = 'signed'"""

EDGE_LINE_KINDS_PER_FILE = f"""
WITH {_EDGE_LINE_CTES}
SELECT file_name, count(*) AS total_lines, count(*) FILTER (kind = 'comment') AS comments,
       count(*) FILTER (kind = 'signed') AS signed_lines, count(*) FILTER (kind = 'unsigned') AS unsigned_lines,
       count(*) FILTER (kind = 'malformed') AS malformed_lines,
       min(line_id) FILTER (kind = 'malformed') AS first_malformed
FROM parsed GROUP BY file_name"""


def _out_degree_histogram_sql(edges_sql: str) -> str:
    return f"""
    WITH edges AS ({edges_sql})
    SELECT degree, count(*) AS vertices,
           count(*) / (SELECT count(*) FROM (SELECT src FROM edges UNION SELECT dst FROM edges)) AS probability
    FROM (SELECT count(*) AS degree FROM edges GROUP BY src) GROUP BY degree"""


OUT_DEGREE_HISTOGRAM = _out_degree_histogram_sql("SELECT * FROM signed_edges")

OUT_DEGREE_DISTRIBUTION = f"SELECT degree, probability FROM ({OUT_DEGREE_HISTOGRAM})"

OUT_DEGREE_DISTRIBUTION_FROM_LINES = f"SELECT degree, probability FROM ({_out_degree_histogram_sql(SIGNED_EDGES_FROM_LINES)})"

VERTICES = f"WITH {_GRAPH_CTES} SELECT id FROM vertices"

SOURCES = "SELECT DISTINCT src AS id FROM signed_edges"

VERTEX_COUNT = f"WITH {_GRAPH_CTES} SELECT count(*) AS vertices FROM vertices"

OUT_DEGREES = "SELECT src AS id, count(*) AS degree FROM signed_edges GROUP BY src"

VERTEX_DEGREES = f"""
WITH {_DEGREE_CTES}
SELECT id, count(*) FILTER (direction = 'out') AS out_degree, count(*) FILTER (direction = 'in') AS in_degree,
       count(*) FILTER (direction = 'out' AND is_friend) AS friends_out,
       count(*) FILTER (direction = 'in' AND is_friend) AS friends_in
FROM ends GROUP BY id"""

GRAPH_SUMMARY = f"""
WITH {_GRAPH_CTES}, size AS (SELECT count(*) AS n FROM vertices)
SELECT (SELECT n FROM size) AS vertices, count(DISTINCT src) AS sources,
       (SELECT n FROM size) - count(DISTINCT src) AS sinks, count(*) AS edges,
       count(DISTINCT (src, dst)) AS distinct_pairs, count(*) FILTER (src = dst) AS self_loops,
       count(*) FILTER (is_friend) AS friend_edges, (SELECT max(degree) FROM ({OUT_DEGREES})) AS max_out_degree,
       count(*) / (SELECT nullif(n, 0) FROM size) AS mean_out_degree
FROM edges"""

SIGNED_DEGREE_DISTRIBUTIONS = f"""
WITH {_DEGREE_CTES},
kinds AS (SELECT direction, id, unnest(['all', if(is_friend, 'friend', 'foe')]) AS kind FROM ends)
SELECT direction, kind, degree, count(*) AS vertices, count(*) / (SELECT count(*) FROM vertices) AS probability
FROM (SELECT direction, kind, id, count(*) AS degree FROM kinds GROUP BY ALL) GROUP BY direction, kind, degree"""

DEGREE_TAIL_EXPONENTS = f"""
WITH {_DEGREE_CTES}
SELECT direction, min_degree, count(*) AS tail_vertices, count(*) / (SELECT count(*) FROM vertices) AS tail_share,
       1 + count(*) / sum(ln(degree / (min_degree::DOUBLE - 0.5))) AS exponent
FROM (SELECT direction, id, count(*) AS degree FROM ends GROUP BY ALL)
JOIN (VALUES (5), (10), (20), (50)) thresholds(min_degree) ON degree >= min_degree GROUP BY direction, min_degree"""

MOST_LIKED_AND_DISLIKED = f"""
WITH {_GRAPH_CTES},
standing AS (
    SELECT dst AS id, count(DISTINCT src) FILTER (is_friend) AS fans,
           count(DISTINCT src) FILTER (NOT is_friend) AS critics, fans - critics AS net
    FROM edges WHERE src <> dst GROUP BY dst
)
SELECT 'liked' AS list_name, row_number() OVER (ORDER BY net DESC, id)::INTEGER AS rank, * FROM standing
QUALIFY rank <= 100
UNION ALL
SELECT 'disliked', row_number() OVER (ORDER BY net, id)::INTEGER AS rank, * FROM standing QUALIFY rank <= 100"""

RECIPROCITY = f"""
WITH {_GRAPH_CTES},
marks AS (SELECT src, dst, if(bool_and(is_friend), 'friend', 'foe') AS kind FROM edges WHERE src <> dst GROUP BY ALL)
SELECT *, pairs / sum(pairs) OVER (PARTITION BY kind) AS share
FROM (
    SELECT mark.kind, coalesce(answer.kind, 'none') AS reverse_kind, count(*) AS pairs
    FROM marks mark LEFT JOIN marks answer ON answer.src = mark.dst AND answer.dst = mark.src GROUP BY ALL
)"""

TRIANGLES_BY_FOE_LINKS = f"""
WITH {_TRIANGLE_CTES}
SELECT foe_links, count(corners) AS triangles, count(corners) / (SELECT nullif(count(*), 0) FROM triangles) AS share,
       foe_links IN (0, 2) AS balanced
FROM (VALUES (0), (1), (2), (3)) kinds(foe_links) LEFT JOIN triangles USING (foe_links) GROUP BY foe_links"""

CLUSTERING_COEFFICIENTS = f"""
WITH {_TRIANGLE_CTES},
degrees AS (SELECT id, count(*) AS d FROM (SELECT unnest([low, high]) AS id FROM links) GROUP BY id),
closed AS (SELECT id, count(*) AS t FROM (SELECT unnest(corners) AS id FROM triangles) GROUP BY id)
SELECT id, coalesce(d, 0) AS neighbours, coalesce(t, 0) AS triangles, coalesce(2 * t / (d * (d - 1)), 0) AS coefficient
FROM vertices LEFT JOIN degrees USING (id) LEFT JOIN closed USING (id)"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {_GRAPH_CTES},
neighbours AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
smallest(id, component) USING KEY (id) AS (
    SELECT id, id FROM vertices
    UNION ALL
    SELECT known.id, min(changed.component)
    FROM smallest changed JOIN neighbours ON src = changed.id JOIN recurring.smallest known ON known.id = dst
    WHERE changed.component < known.component GROUP BY known.id
)
SELECT id, component, count(*) OVER (PARTITION BY component) AS component_size FROM smallest"""

FRIEND_PAGERANK = f"""
WITH RECURSIVE {_GRAPH_CTES},
links AS (SELECT DISTINCT src, dst FROM edges WHERE is_friend AND src <> dst),
accounts AS (
    SELECT id, count(src) AS out_links, count(*) OVER () AS n FROM vertices LEFT JOIN links ON src = id GROUP BY id
),
scores(step, id, out_links, score) AS (
    SELECT 0, id, out_links, 1 / n FROM accounts
    UNION ALL
    SELECT step + 1, id, out_links, 0.15::DOUBLE / n + 0.85 * (coalesce(inflow, 0) + stranded / n)
    FROM accounts
    LEFT JOIN (SELECT dst, sum(score / out_links) AS inflow FROM scores JOIN links ON src = id GROUP BY dst) ON dst = id
    JOIN (SELECT step, sum(if(out_links = 0, score, 0)) AS stranded FROM scores GROUP BY step) ON step < 20
)
SELECT id, score FROM scores WHERE step = 20"""

LATEST_EDGE_SIGNS = f"""
WITH {_GRAPH_CTES}
SELECT src, dst, is_friend, created_at AS marked_at FROM edges
QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY created_at DESC NULLS LAST, is_friend) = 1"""

DAILY_ACTIVITY = """
SELECT created_at::DATE AS day, count(*) FILTER (sign_text = '+1') AS friend_marks,
       count(*) FILTER (sign_text IS DISTINCT FROM '+1') AS foe_marks, count(DISTINCT src) AS active_sources
FROM (SELECT DISTINCT src, dst, sign_text, created_at FROM signed_edges WHERE created_at IS NOT NULL) GROUP BY day"""

FRIEND_SUGGESTIONS = """
WITH pairs AS (
    SELECT src, dst, bool_and(sign_text IS NOT DISTINCT FROM '+1') AS likes
    FROM signed_edges WHERE src <> dst GROUP BY ALL
),
candidates AS (
    SELECT a.src, b.dst, count(*) AS via_friends FROM pairs a JOIN pairs b ON a.dst = b.src
    WHERE a.likes AND b.likes AND a.src <> b.dst GROUP BY ALL
)
SELECT src AS id, (row_number() OVER (PARTITION BY src ORDER BY via_friends DESC, dst))::INTEGER AS rank,
       dst AS suggested, via_friends
FROM candidates ANTI JOIN pairs USING (src, dst) QUALIFY rank <= 10"""
