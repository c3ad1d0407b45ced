"""DuckDB reference SQL for the classifier queries, run against the same input tables."""

DOCUMENTS_FROM_LINES = r"""
SELECT line_id, doc_set, fields[1] AS label,
       if(rtrim(fields[2], ',') = '', [], string_split(rtrim(fields[2], ','), ',')) AS terms
FROM (SELECT *, string_split(line_text, chr(9)) AS fields FROM labeled_lines)
WHERE fields[2] <> '' AND NOT regexp_matches(line_text, '[\r\n]')"""

_LINES = f"SELECT line_id AS doc_id, label, terms FROM ({DOCUMENTS_FROM_LINES})"
_TRAINING_LINES = f"{_LINES} WHERE doc_set = 'train'"
_TEST_LINES = f"{_LINES} WHERE doc_set = 'test'"

_DOCUMENTS = "SELECT doc_id, doc_label AS label, terms FROM labeled_docs"
_TRAINING = f"{_DOCUMENTS} WHERE doc_set = 'train' AND doc_label IS NOT NULL"
_TEST = f"{_DOCUMENTS} WHERE doc_set = 'test' AND doc_label IS NOT NULL"

_LANGUAGE_DOCUMENTS = r"""
SELECT doc_id, lang AS label, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS terms
FROM documents WHERE lang IS NOT NULL"""

_ACCURACY = """
count(*) FILTER (label = predicted) AS correct, count(doc_id) AS total,
100 * correct / nullif(count(doc_id), 0) AS accuracy_pct"""


def _term_occurrences_sql(training_sql: str) -> str:
    return f"SELECT * FROM (SELECT label, unnest(terms) AS term FROM ({training_sql})) WHERE term IS NOT NULL"


def _model_sql(training_sql: str) -> str:
    return f"""
    SELECT label, term, count(*) AS count, (sum(count(*)) OVER (PARTITION BY label))::BIGINT AS total
    FROM ({_term_occurrences_sql(training_sql)}) GROUP BY label, term"""


def _variant_prediction_ctes(
    training_sql: str, test_sql: str, smoothing: str = "1"
) -> str:
    """Build the ``scores`` and ``predictions`` CTEs, scoring each test document with the model for its ``variant``."""
    return f"""
    training AS ({training_sql}),
    test AS ({test_sql}),
    counts AS (
        SELECT variant, candidate, term, count(*) AS n
        FROM (SELECT variant, label AS candidate, unnest(terms) AS term FROM training)
        WHERE term IS NOT NULL GROUP BY ALL
    ),
    totals AS (
        SELECT * FROM (SELECT variant, candidate, sum(n)::DOUBLE AS t FROM counts GROUP BY ALL)
        JOIN (SELECT variant, count(DISTINCT term) AS v FROM counts GROUP BY variant) USING (variant)
    ),
    scores AS (
        SELECT variant, doc_id, candidate,
               sum(if(term IS NULL, 0, ln((coalesce(n, 0) + {smoothing}) / (t + {smoothing} * v)))) AS score
        FROM (SELECT variant, doc_id, unnest(list_append(coalesce(terms, []), NULL)) AS term FROM test)
        JOIN totals USING (variant) LEFT JOIN counts USING (variant, candidate, term)
        GROUP BY variant, doc_id, candidate
    ),
    winners AS (
        SELECT * FROM scores
        QUALIFY row_number() OVER (PARTITION BY variant, doc_id ORDER BY round(score, 6) DESC, candidate) = 1
    ),
    predictions AS (
        SELECT variant, doc_id, label, coalesce(candidate, '') AS predicted, coalesce(score, '-inf'::DOUBLE) AS score
        FROM test LEFT JOIN winners USING (variant, doc_id)
    )"""


def _prediction_ctes(training_sql: str, test_sql: str) -> str:
    return _variant_prediction_ctes(
        f"SELECT 0 AS variant, * FROM ({training_sql})",
        f"SELECT 0 AS variant, * FROM ({test_sql})",
    )


MODEL_FROM_LINES = _model_sql(_TRAINING_LINES)

MODEL_FILE_LINES = f"""
WITH model AS ({MODEL_FROM_LINES})
SELECT 'conditionals' AS folder, concat(label, chr(9), term, chr(9), count) AS value FROM model
UNION SELECT 'sums', concat(label, chr(9), total) FROM model"""

PREDICTIONS_FROM_LINES = f"WITH {_prediction_ctes(_TRAINING_LINES, _TEST_LINES)} SELECT label, predicted, score FROM predictions"

ACCURACY_FROM_LINES = f"WITH {_prediction_ctes(_TRAINING_LINES, _TEST_LINES)} SELECT {_ACCURACY} FROM predictions"

TERM_OCCURRENCES = (
    f"SELECT label, term, 1::BIGINT AS count FROM ({_term_occurrences_sql(_TRAINING)})"
)

MODEL = _model_sql(_TRAINING)

TERM_COUNTS = f"SELECT label, term, count FROM ({MODEL})"

LABEL_SUMMARY = f"""
SELECT label, count(DISTINCT doc_id) AS documents, count(term) AS total, count(DISTINCT term) AS distinct_terms
FROM (SELECT doc_id, label, unnest(list_append(coalesce(terms, []), NULL)) AS term FROM ({_TRAINING})) GROUP BY label"""

_ALL_TEST_PREDICTION_CTES = _prediction_ctes(
    _TRAINING, f"{_DOCUMENTS} WHERE doc_set = 'test'"
)

TEST_SCORES = (
    f"WITH {_ALL_TEST_PREDICTION_CTES} SELECT doc_id, candidate, score FROM scores"
)

BEST_TEST_SCORES = f"WITH {_ALL_TEST_PREDICTION_CTES} SELECT doc_id, candidate AS predicted, score FROM winners"

TEST_PREDICTIONS = f"WITH {_prediction_ctes(_TRAINING, _TEST)} SELECT doc_id, label, predicted, score FROM predictions"

NON_TRAINING_PREDICTIONS = f"""
WITH {_prediction_ctes(_TRAINING, _DOCUMENTS + " WHERE doc_set <> 'train'")}
SELECT doc_id, label, predicted, score FROM predictions"""

PREDICTIONS_WITH_CONFIDENCE = f"""
WITH {_prediction_ctes(_TRAINING, _DOCUMENTS + " WHERE doc_set = 'new'")}
SELECT doc_id, predicted, predictions.score, 1 / sum(exp(scores.score - predictions.score)) AS confidence
FROM predictions LEFT JOIN scores USING (doc_id) GROUP BY ALL"""

PREDICTIONS_WITH_PRIORS = f"""
WITH {_prediction_ctes(_TRAINING, _TEST)},
priors AS (SELECT label AS candidate, ln(count(*) / sum(count(*)) OVER ()) AS prior FROM training GROUP BY label),
favoured AS (
    SELECT doc_id, candidate, score + prior AS posterior FROM scores JOIN priors USING (candidate)
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(posterior, 6) DESC, candidate) = 1
)
SELECT doc_id, label, coalesce(candidate, '') AS predicted, coalesce(posterior, '-inf'::DOUBLE) AS score
FROM test LEFT JOIN favoured USING (doc_id)"""

LANGUAGE_PREDICTIONS = f"""
WITH {_prediction_ctes(_LANGUAGE_DOCUMENTS + " AND doc_id % 5 <> 0", _LANGUAGE_DOCUMENTS + " AND doc_id % 5 = 0")}
SELECT doc_id, label, predicted, score FROM predictions"""

INDICATIVE_TERMS = f"""
WITH model AS ({MODEL}),
contrast AS (
    SELECT *, sum(count) OVER (PARTITION BY term) - count AS m, sum(count) OVER () - total AS u,
           (SELECT count(DISTINCT term) FROM model) AS v
    FROM model
)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY (count + 1) / (m + 1) DESC, term)::INTEGER AS rank,
       term, count, ((count + 1) / (total + v)) / ((m + 1) / (u + v)) AS lift
FROM contrast QUALIFY rank <= 20"""

TEST_ACCURACY = f"SELECT {_ACCURACY} FROM ({TEST_PREDICTIONS})"

CONFUSION_MATRIX = f"""
SELECT label, predicted, count(*) AS documents, count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM ({TEST_PREDICTIONS}) GROUP BY label, predicted"""

PRECISION_AND_RECALL = f"""
WITH outcomes AS ({TEST_PREDICTIONS}),
counted AS (
    SELECT name, count(*) FILTER (label = name) AS support, count(*) FILTER (predicted = name) AS predictions,
           count(*) FILTER (label = predicted) AS correct
    FROM (SELECT *, unnest(list_distinct([label, predicted])) AS name FROM outcomes) GROUP BY name
)
SELECT name AS label, support, predictions, correct, correct / nullif(predictions, 0) AS precision,
       correct / nullif(support, 0) AS recall, 2 * correct / (support + predictions) AS f1
FROM counted"""

_TRAINING_PER_SETTING = f"SELECT * FROM settings, ({_TRAINING})"
_TEST_PER_SETTING = f"SELECT * FROM settings, ({_TEST})"

ACCURACY_BY_SMOOTHING = f"""
WITH settings AS (SELECT unnest([0.0625, 0.25, 0.5, 1, 2])::DOUBLE AS variant),
{_variant_prediction_ctes(_TRAINING_PER_SETTING, _TEST_PER_SETTING, smoothing="variant")}
SELECT variant AS smoothing, {_ACCURACY} FROM settings LEFT JOIN predictions USING (variant) GROUP BY variant"""

_IS_VALIDATION_FOLD = "variant = (doc_id % 5 + 5) % 5"

ACCURACY_BY_FOLD = f"""
WITH settings AS (SELECT unnest([0, 1, 2, 3, 4]) AS variant),
{_variant_prediction_ctes(f"{_TRAINING_PER_SETTING} WHERE NOT {_IS_VALIDATION_FOLD}", f"{_TRAINING_PER_SETTING} WHERE {_IS_VALIDATION_FOLD}")}
SELECT variant AS fold, {_ACCURACY} FROM predictions GROUP BY variant"""


def _drop_rare_terms_sql(documents_sql: str) -> str:
    return f"""
    SELECT variant, doc_id, label, list(term) FILTER (found_in >= variant) AS terms
    FROM (SELECT variant, doc_id, label, unnest(list_append(coalesce(terms, []), NULL)) AS term FROM ({documents_sql}))
    LEFT JOIN spread USING (term) GROUP BY variant, doc_id, label"""


ACCURACY_BY_DOCUMENT_FREQUENCY = f"""
WITH settings AS (SELECT unnest([1, 2, 5]) AS variant),
spread AS (
    SELECT term, count(DISTINCT doc_id) AS found_in FROM (SELECT doc_id, unnest(terms) AS term FROM ({_TRAINING}))
    WHERE term IS NOT NULL GROUP BY term
),
{_variant_prediction_ctes(_drop_rare_terms_sql(_TRAINING_PER_SETTING), _drop_rare_terms_sql(_TEST_PER_SETTING))}
SELECT variant AS min_documents, (SELECT count(*) FROM spread WHERE found_in >= variant) AS vocabulary, {_ACCURACY}
FROM settings LEFT JOIN predictions USING (variant) GROUP BY variant"""

ACCURACY_BY_BATCH = f"""
WITH delivered AS (SELECT *, doc_label AS label FROM labeled_docs WHERE doc_set = 'train' AND doc_label IS NOT NULL),
settings AS (SELECT DISTINCT batch_no AS variant FROM delivered),
{_variant_prediction_ctes("SELECT * FROM settings JOIN delivered ON batch_no <= variant", _TEST_PER_SETTING)}
SELECT variant AS batch_no, (SELECT count(*) FROM delivered WHERE delivered.batch_no <= variant) AS trained_on,
       {_ACCURACY}
FROM settings LEFT JOIN predictions USING (variant) GROUP BY variant"""
