"""DuckDB reference SQL for the propagation queries, run against the same input tables."""

from batchmine.queries.network_sql import EDGES_FROM_LINES

_VERTEX_DRAW = "('0x' || md5(concat('-559038737:v:', id))[:8])::BIGINT / 4294967296"
_EDGE_DRAW = "('0x' || md5(concat('-559038737:e:', src, ':', dst, ':', k))[:8])::BIGINT / 4294967296"


def _simulation_ctes(edges_sql: str = "SELECT * FROM signed_edges") -> str:
    return f"""
    edges AS ({edges_sql}),
    sources AS (SELECT DISTINCT src AS id FROM edges),
    drawn AS (SELECT id FROM sources WHERE {_VERTEX_DRAW} < 0.00125),
    tries AS (SELECT src, dst, row_number() OVER (PARTITION BY src, dst) AS k FROM edges),
    live AS (SELECT * FROM tries WHERE {_EDGE_DRAW} < 0.5),
    useful AS (SELECT DISTINCT src, dst FROM live JOIN sources ON id = dst),
    walks(initiator, id, hop) AS (
        SELECT id, id, 0 FROM drawn
        UNION SELECT initiator, dst, hop + 1 FROM walks JOIN useful ON src = id WHERE hop < 3
    )"""


_RECEIVED = "SELECT id, id IN (SELECT id FROM walks) AS received FROM sources"

RECEIVERS = f"WITH RECURSIVE {_simulation_ctes()} {_RECEIVED}"

RECEIVERS_IN_EDGE_FILES = (
    f"WITH RECURSIVE {_simulation_ctes(EDGES_FROM_LINES)} {_RECEIVED}"
)

SAMPLED_INITIATORS = f"WITH RECURSIVE {_simulation_ctes()} SELECT id, id IN (SELECT id FROM drawn) AS received FROM sources"

LIVE_EDGES = f"WITH RECURSIVE {_simulation_ctes()} SELECT src, dst, k FROM live"

INITIATOR_MESSAGES = (
    "SELECT src, dst FROM signed_edges WHERE src IN (SELECT vertex_id FROM initiators)"
)

STATE_AFTER_ONE_DELIVERY = f"""
WITH state AS (
    SELECT DISTINCT src AS id, src IN (SELECT vertex_id FROM initiators WHERE vertex_id IS NOT NULL) AS flagged,
           src IN (SELECT dst FROM ({INITIATOR_MESSAGES})) AS addressed
    FROM signed_edges
)
SELECT id, flagged OR addressed AS received, addressed AND NOT flagged AS newly_reached FROM state"""

CAMPAIGN_HOPS = f"""
WITH RECURSIVE {_simulation_ctes()},
spread(campaign, id, hop) AS (
    SELECT campaign, id, 0 FROM initiators JOIN sources ON id = vertex_id
    UNION SELECT campaign, dst, hop + 1 FROM spread JOIN useful ON src = id WHERE hop < 3
)
SELECT campaign, id, min(hop) AS hop FROM spread GROUP BY ALL"""

MESSAGES_PER_HOP = f"""
WITH RECURSIVE {_simulation_ctes()},
reached AS (SELECT id, min(hop) AS hop FROM walks GROUP BY id),
sent AS (
    SELECT round_no, sender.id AS sender, dst, recipient.hop, dst IN (SELECT id FROM sources) AS is_source
    FROM (VALUES (1), (2), (3)) numbers(round_no)
    LEFT JOIN reached sender ON sender.hop = round_no - 1
    LEFT JOIN live ON src = sender.id
    LEFT JOIN reached recipient ON recipient.id = dst
)
SELECT round_no, count(DISTINCT sender) AS senders, count(dst) AS messages, count(DISTINCT dst) AS recipients,
       count(DISTINCT dst) FILTER (NOT is_source) AS lost,
       count(DISTINCT dst) FILTER (hop < round_no) AS already_reached,
       count(DISTINCT dst) FILTER (hop = round_no) AS newly_reached
FROM sent GROUP BY round_no"""


def _shortest_paths_cte(seeds_table: str, edges_table: str) -> str:
    return f"""
    shortest(id, hop) USING KEY (id) AS (
        SELECT id, 0 FROM {seeds_table}
        UNION ALL
        SELECT DISTINCT dst, hop + 1 FROM shortest JOIN {edges_table} ON src = id
        WHERE dst NOT IN (SELECT id FROM recurring.shortest)
    )"""


HOPS_WITHOUT_LIMIT = f"""
WITH RECURSIVE {_simulation_ctes()}, {_shortest_paths_cte("drawn", "useful")}
SELECT id, hop IS NOT NULL AS received, hop FROM sources LEFT JOIN shortest USING (id)"""

FRIEND_HOP_DISTANCES = f"""
WITH RECURSIVE
vertices AS (SELECT DISTINCT unnest([src, dst]) AS id FROM signed_edges),
starts AS (SELECT id FROM vertices WHERE id IN (SELECT vertex_id FROM initiators)),
friends AS (SELECT src, dst FROM signed_edges WHERE sign_text = '+1'),
{_shortest_paths_cte("starts", "friends")}
SELECT id, hop AS hops FROM vertices LEFT JOIN shortest USING (id)"""

REACH_BY_SCOPE_AND_PROBABILITY = f"""
WITH RECURSIVE {_simulation_ctes()},
settings AS (SELECT scope, unnest([10, 25, 50, 100]) AS probability_pct FROM unnest(['all', 'friend']) scopes(scope)),
used AS (
    SELECT scope, probability_pct, src, dst, row_number() OVER (PARTITION BY scope, probability_pct, src, dst) AS k
    FROM settings JOIN edges ON scope = 'all' OR sign_text = '+1'
),
open AS (SELECT * FROM used WHERE {_EDGE_DRAW} < probability_pct / 100 AND dst IN (SELECT id FROM sources)),
spread(scope, probability_pct, id, hop) AS (
    SELECT scope, probability_pct, id, 0 FROM settings, drawn
    UNION
    SELECT scope, probability_pct, dst, hop + 1 FROM spread JOIN open USING (scope, probability_pct)
    WHERE src = id AND hop < 3
)
SELECT scope, probability_pct, rounds, count(DISTINCT id) FILTER (hop <= rounds) AS reached
FROM (SELECT *, unnest([1, 2, 3]) AS rounds FROM settings) LEFT JOIN spread USING (scope, probability_pct)
GROUP BY ALL"""

CREDITS_PER_INITIATOR = f"""
WITH RECURSIVE {_simulation_ctes()}
SELECT initiator, count(*) AS credited, max(hop) AS max_hop
FROM (SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY id ORDER BY hop, initiator) = 1)
GROUP BY initiator"""
