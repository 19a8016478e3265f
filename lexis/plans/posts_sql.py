"""Reference SQL (DuckDB dialect) for the posts jobs, used as independent checks.

Each constant is a complete statement over views named after the tables.
They restate the jobs' definitions with plain window functions and joins;
they are for testing on small tables, not for production runs.
"""

# Unicode default full lower-casing of `text`: capital I with dot above becomes
# "i" plus a combining dot, and a capital sigma ending a word becomes final sigma.
_LOWER_TEXT = r"""lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'))"""

# Shared common table expressions: examples, hold-out, words, TF-IDF model.
_PRELUDE = r"""
WITH latest AS (
  SELECT post_id, arg_max({'label': sentiment, 'text': text}, ingested_at) AS r
  FROM posts GROUP BY post_id
), examples AS (
  SELECT post_id, r.label AS label, r.text AS text FROM latest
  WHERE r.label IS NOT NULL AND r.text IS NOT NULL
), hashed AS (
  SELECT *, ('0x' || substr(md5('42:' || post_id::VARCHAR), 1, 8))::BIGINT AS h FROM examples
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY h DESC, post_id DESC) AS rn, count(*) OVER () AS n FROM hashed
), split AS (
  SELECT post_id, label, text, rn <= ceil(0.2 * n) AS is_test FROM ranked
), tokens AS (
  SELECT post_id, label, is_test, unnest(regexp_extract_all(""" + _LOWER_TEXT + r""", '[\p{L}\p{N}_]{2,}')) AS term FROM split
), counts AS (
  SELECT post_id, label, is_test, term, count(*) AS cnt FROM tokens GROUP BY ALL
), n_train AS (
  SELECT count(*) AS n FROM split WHERE NOT is_test
), idf AS (
  SELECT term, ln((n_train.n + 1.0) / (count(*) + 1.0)) + 1 AS idf
  FROM counts, n_train WHERE NOT is_test GROUP BY term, n_train.n
), weighted AS (
  SELECT c.post_id, c.label, c.is_test, c.term, c.cnt * i.idf AS w FROM counts c JOIN idf i USING (term)
), normed AS (
  SELECT *, w / sqrt(sum(w * w) OVER (PARTITION BY post_id)) AS x FROM weighted
), classes AS (
  SELECT label, count(*) AS n_c, ln(count(*) / (SELECT n FROM n_train)) AS log_prior
  FROM split WHERE NOT is_test GROUP BY label
), sums AS (
  SELECT label, term, sum(x) AS s FROM normed WHERE NOT is_test GROUP BY label, term
), totals AS (
  SELECT label, sum(s) AS total FROM sums GROUP BY label
), model AS (
  SELECT c.label, i.term, ln((coalesce(s.s, 0) + 1) / (coalesce(t.total, 0) + (SELECT count(*) FROM idf))) AS log_prob,
         c.log_prior, i.idf
  FROM classes c CROSS JOIN idf i LEFT JOIN sums s ON s.label = c.label AND s.term = i.term
  LEFT JOIN totals t ON t.label = c.label
), test AS (
  SELECT post_id, label FROM split WHERE is_test
), dots AS (
  SELECT n.post_id, m.label AS cls, sum(n.x * m.log_prob) AS dot
  FROM normed n JOIN model m USING (term) WHERE n.is_test GROUP BY n.post_id, m.label
), scores AS (
  SELECT t.post_id, t.label, c.label AS cls, c.log_prior + coalesce(d.dot, 0) AS score
  FROM test t CROSS JOIN classes c LEFT JOIN dots d ON d.post_id = t.post_id AND d.cls = c.label
), predictions AS (
  SELECT post_id, label, cls AS prediction, score FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY round(score, 9) DESC, cls) AS k FROM scores)
  WHERE k = 1
)
"""

NAIVE_BAYES_PREDICTIONS_SQL = _PRELUDE + "SELECT post_id, label, prediction, score FROM predictions"

CONFUSION_COUNTS_SQL = _PRELUDE + """
SELECT label, prediction, count(*) AS rows FROM predictions GROUP BY label, prediction
"""

HELD_OUT_ACCURACY_SQL = _PRELUDE + """
SELECT avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy FROM predictions
"""

_PER_CLASS = """
, cls AS (
  SELECT label::VARCHAR AS c FROM predictions UNION SELECT prediction::VARCHAR FROM predictions
), pc AS (
  SELECT c,
    count(*) FILTER (WHERE p.label::VARCHAR = c AND p.prediction::VARCHAR = c) AS tp,
    count(*) FILTER (WHERE p.prediction::VARCHAR = c) AS pred,
    count(*) FILTER (WHERE p.label::VARCHAR = c) AS support
  FROM cls, predictions p GROUP BY c
), f AS (
  SELECT c, support, tp,
    CASE WHEN pred > 0 THEN tp / pred ELSE 0 END AS precision,
    CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall
  FROM pc
), g AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM f
)
"""

CLASSIFICATION_REPORT_SQL = _PRELUDE + _PER_CLASS + """
SELECT c AS row, precision, recall, f1, support FROM g
UNION ALL SELECT 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support) FROM g
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM g
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM g
"""

WEIGHTED_F1_SQL = _PRELUDE + _PER_CLASS + """
SELECT sum(f1 * support) / sum(support) AS weighted_f1 FROM g
"""

HELD_OUT_SPLIT_SQL = _PRELUDE + "SELECT post_id, is_test FROM split"

NAIVE_BAYES_MODEL_SQL = _PRELUDE + "SELECT label, term, log_prob, log_prior, idf FROM model"

DISTINCT_LABELS_SQL = "SELECT DISTINCT sentiment AS label FROM posts WHERE sentiment IS NOT NULL ORDER BY 1"

HASH_SPLIT_SQL = _PRELUDE.replace("'42:'", "'10:'") + """
SELECT post_id, CASE WHEN h < 0.8 * 4294967296 THEN 'train' ELSE 'test' END AS split FROM hashed
"""

_EXAMPLES = _PRELUDE.split("), hashed AS (")[0] + ")\n"

INDEX_LABELS_SQL = _EXAMPLES + """
SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label::VARCHAR) - 1)::DOUBLE AS label_index,
       count(*) AS examples
FROM examples GROUP BY label
"""

LABEL_DISTRIBUTION_SQL = _EXAMPLES + """
, lens AS (
  SELECT label, length(text) AS len,
         count(*) OVER (PARTITION BY label ORDER BY length(text) RANGE UNBOUNDED PRECEDING) AS at_most,
         count(*) OVER (PARTITION BY label) AS n
  FROM examples
)
SELECT label, max(n) AS examples, min(len) AS min_len,
       min(len) FILTER (WHERE at_most * 100 >= 25 * n) AS p25,
       min(len) FILTER (WHERE at_most * 100 >= 50 * n) AS p50,
       min(len) FILTER (WHERE at_most * 100 >= 75 * n) AS p75,
       max(len) AS max_len
FROM lens GROUP BY label
"""

TERM_COUNTS_SQL = _EXAMPLES + r"""
, tokens AS (
  SELECT post_id, unnest(regexp_extract_all(""" + _LOWER_TEXT + r""", '[\p{L}\p{N}_]{2,}')) AS term FROM examples
)
SELECT post_id, term, count(*) AS count FROM tokens GROUP BY post_id, term
"""
