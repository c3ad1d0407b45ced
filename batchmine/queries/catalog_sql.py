"""DuckDB reference SQL that defines the expected results of the catalog queries over the same tables."""

_AUTHOR_NAMES_CTE = "names AS (SELECT author_id, min(author_name) AS name FROM authors WHERE author_id IS NOT NULL GROUP BY 1)"

EXPORTABLE_AUTHORS = r"""
SELECT author_id, coalesce(author_name, '') AS author_name FROM authors
WHERE NOT regexp_matches(coalesce(author_name, ''), '[\t\r\n]')"""

EXPORTABLE_BOOKS = r"""
SELECT author_id, pub_year, coalesce(title, '') AS title FROM books
WHERE NOT regexp_matches(coalesce(title, ''), '[\t\r\n]')"""

EXPORTED_BOOK_LINES = f"SELECT concat(author_id, chr(9), pub_year, chr(9), title) AS value FROM ({EXPORTABLE_BOOKS})"

EXPORTABLE_BOOKS_WITH_AUTHORS = f"""
SELECT author_name AS name, title, pub_year AS year
FROM ({EXPORTABLE_BOOKS}) JOIN ({EXPORTABLE_AUTHORS}) USING (author_id)"""

BOOKS_WITH_AUTHORS = "SELECT author_name AS name, title, pub_year AS year FROM books JOIN authors USING (author_id)"

BOOKS_WITH_AUTHORS_AND_BATCH = """
SELECT author_name AS name, title, pub_year AS year, batch_no FROM books JOIN authors USING (author_id)"""

BIBLIOGRAPHIES = f"""
WITH {_AUTHOR_NAMES_CTE}
SELECT names.author_id, name, count(books.author_id) AS books, count(DISTINCT title) AS titles,
       min(pub_year) AS first_year, max(pub_year) AS last_year
FROM names LEFT JOIN books ON books.author_id = names.author_id GROUP BY ALL"""

JOIN_PROBLEMS = """
WITH counted AS (
    SELECT id AS author_id,
           (SELECT count(*) FROM authors WHERE authors.author_id IS NOT DISTINCT FROM id) AS author_rows,
           (SELECT count(*) FROM books WHERE books.author_id IS NOT DISTINCT FROM id) AS book_rows
    FROM (SELECT author_id AS id FROM authors UNION SELECT author_id FROM books)
)
SELECT author_id,
       CASE WHEN author_id IS NULL THEN 'null_key' WHEN author_rows = 0 THEN 'unknown_author'
            WHEN author_rows > 1 THEN 'repeated_author' WHEN book_rows = 0 THEN 'no_books' END AS problem,
       author_rows, book_rows, if(author_id IS NULL, 0, author_rows * book_rows) AS joined_rows
FROM counted WHERE problem IS NOT NULL"""

TOP_AUTHORS_PER_DECADE = f"""
WITH {_AUTHOR_NAMES_CTE},
published AS (
    SELECT (floor(pub_year / 10) * 10)::INTEGER AS decade, author_id, name, count(*) AS books
    FROM books JOIN names USING (author_id) WHERE pub_year IS NOT NULL GROUP BY ALL
)
SELECT decade, row_number() OVER (PARTITION BY decade ORDER BY books DESC, author_id)::INTEGER AS rank,
       author_id, name, books, books / sum(books) OVER (PARTITION BY decade) AS share
FROM published QUALIFY rank <= 5"""

TOP_TITLE_WORDS = rf"""
WITH {_AUTHOR_NAMES_CTE},
words AS (SELECT author_id, unnest(regexp_extract_all(lower(title), '[\p{{L}}\p{{N}}]+')) AS word FROM books),
counted AS (
    SELECT author_id, word, count(*) AS count FROM words WHERE word NOT IN ('the', 'to', 'and', 'in') GROUP BY ALL
)
SELECT author_id, row_number() OVER (PARTITION BY author_id ORDER BY count DESC, word)::INTEGER AS rank,
       name, word, count
FROM counted JOIN names USING (author_id) QUALIFY rank <= 3"""
