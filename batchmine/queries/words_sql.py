"""DuckDB reference SQL for the word queries, run against the same tables."""

_WORD_CTES = r"""
words AS (
    SELECT line_id, file_name, batch_no, unnest(list) AS word, generate_subscripts(list, 1)::INTEGER AS position
    FROM (SELECT *, regexp_extract_all(lower(line_text), '[\p{L}\p{N}]+') AS list FROM text_lines)
),
kept AS (SELECT * FROM words WHERE word NOT IN ('the', 'to', 'and', 'in')),
counts AS (SELECT word, count(*) AS count FROM kept GROUP BY word)"""

TEXT_FILE_LINES = r"SELECT line_text AS value FROM text_lines WHERE NOT regexp_matches(line_text, '[\r\n]')"

WORD_POSITIONS = f"WITH {_WORD_CTES} SELECT line_id, position, word FROM words"

FILTERED_WORD_POSITIONS = f"WITH {_WORD_CTES} SELECT line_id, position, word FROM kept"

WORD_COUNTS = f"WITH {_WORD_CTES} SELECT word, count FROM counts"

WORD_COUNTS_WITH_FIRST_BATCH = f"""
WITH {_WORD_CTES}
SELECT word, count(*) AS count, min(batch_no) AS first_batch FROM kept GROUP BY word"""

WORD_COUNTS_BY_STOP_LIST = f"""
WITH {_WORD_CTES}
SELECT list.list_name, counted.word, counted.count
FROM (SELECT word, count(*) AS count FROM words GROUP BY word) counted,
     (SELECT list_name, list(lower(word)) AS entries FROM stop_words GROUP BY list_name) list
WHERE NOT coalesce(list_contains(list.entries, counted.word), false)"""

TOP_WORDS_PER_FILE = f"""
WITH {_WORD_CTES}
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY count DESC, word)::INTEGER AS rank,
       word, count, count / sum(count) OVER (PARTITION BY file_name) AS share
FROM (SELECT file_name, word, count(*) AS count FROM kept GROUP BY ALL)
QUALIFY rank <= 10"""

WORD_FREQUENCY_DISTRIBUTION = f"""
WITH {_WORD_CTES}
SELECT count AS frequency, count(*) AS words, count(*) / (SELECT count(*) FROM counts) AS probability
FROM counts GROUP BY count"""

WORD_RANK_COVERAGE = f"""
WITH {_WORD_CTES}
SELECT word, count, row_number() OVER ranking AS rank, sum(count) OVER ranking / sum(count) OVER () AS coverage
FROM counts WINDOW ranking AS (ORDER BY count DESC, word)"""

STOP_WORD_CANDIDATES = f"""
WITH {_WORD_CTES}
SELECT word, count(DISTINCT file_name) AS files, count(*) AS count,
       word IN (SELECT lower(word) FROM stop_words WHERE word IS NOT NULL) AS listed
FROM words GROUP BY word
HAVING 2 * files >= (SELECT count(DISTINCT file_name) FROM text_lines)"""

COLLOCATIONS = r"""
WITH lines AS (
    SELECT regexp_extract_all(line, '[\p{L}\p{N}]+') AS list
    FROM (SELECT unnest(regexp_split_to_array(lower(line_text), '[\r\n]')) AS line FROM text_lines)
),
pairs AS (
    SELECT first_word, second_word, count(*) AS count
    FROM (SELECT unnest(list) AS first_word, unnest(list[2:]) AS second_word FROM lines)
    WHERE first_word NOT IN ('the', 'to', 'and', 'in') AND second_word NOT IN ('the', 'to', 'and', 'in')
    GROUP BY ALL
),
products AS (
    SELECT *, count * sum(count) OVER () AS seen,
           sum(count) OVER (PARTITION BY first_word) * sum(count) OVER (PARTITION BY second_word) AS expected
    FROM pairs
)
SELECT first_word, second_word, count, seen / expected AS lift FROM products WHERE count >= 5 AND seen > expected"""
