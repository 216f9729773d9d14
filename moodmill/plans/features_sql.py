"""DuckDB reference queries for the exact expected results of the feature jobs."""

from moodmill.plans.inputs_sql import PROCESSED_SPLITS, clean_terms


def with_vocabulary(longest: int = 3) -> str:
    """Build the ``processed``, ``found`` (term occurrences), ``ranked`` and ``vocabulary`` CTEs."""
    return f"""
        WITH processed AS MATERIALIZED ({PROCESSED_SPLITS}),
        found AS MATERIALIZED ({clean_terms("processed", "comment_id, split_name", longest)}),
        ranked AS (
            SELECT term, ngram_size, count(*) AS total_count, count(DISTINCT comment_id) AS doc_count,
                   row_number() OVER (ORDER BY count(*) DESC, term) AS term_rank
            FROM found WHERE split_name = 'train' GROUP BY term, ngram_size),
        vocabulary AS MATERIALIZED (
            SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, total_count, doc_count,
                   ln((SELECT 1 + count(*) FROM processed WHERE split_name = 'train')
                      / (1 + doc_count)) + 1 AS idf
            FROM ranked WHERE term_rank <= 10000)"""


def weights(occurrences_table: str, key: str) -> str:
    """Build a query for the TF-IDF ``weight`` of each in-vocabulary term, L2-normalised per key."""
    return f"""
        SELECT {key}, term, term_index, raw / sqrt(sum(raw * raw) OVER (PARTITION BY {key})) AS weight
        FROM (SELECT {key}, term, term_index, sum(idf) AS raw
              FROM {occurrences_table} JOIN vocabulary USING (term) GROUP BY ALL)"""


def feature_vectors_sql(source: str, occurrences_table: str, key: str) -> str:
    """Build a query for each key's sparse vector as ``feature_indices`` and ``feature_values``."""
    return f"""
        SELECT {key}, list(place::INT ORDER BY place) AS feature_indices,
               list(weight ORDER BY place) AS feature_values
        FROM (SELECT {key}, term_index AS place, weight FROM ({weights(occurrences_table, key)})
              UNION ALL
              SELECT {key}, (SELECT count(*) FROM vocabulary) + unnest([0, 1, 2, 3]),
                     unnest([word_count, num_stop_words, num_chars, num_chars_cleaned])
              FROM {source})
        WHERE weight <> 0 GROUP BY {key}"""


FIT_VOCABULARY = f"{with_vocabulary()} FROM vocabulary"

BOW_MATRIX = f"""{with_vocabulary(longest=1)}
    SELECT comment_id, term, split_name, term_index, count(*)::INT AS term_count
    FROM found JOIN vocabulary USING (term) GROUP BY ALL"""

TFIDF_MATRIX = f"""{with_vocabulary()},
    train AS (FROM found WHERE split_name = 'train') {weights("train", "comment_id")}"""

TFIDF_HOLDOUT = f"""{with_vocabulary()},
    known AS (SELECT comment_id, list(term ORDER BY term) AS terms, list(weight ORDER BY term) AS weights
              FROM ({weights("found", "comment_id")}) GROUP BY comment_id),
    unseen AS (SELECT comment_id, count(*)::INT AS num_unseen
               FROM found ANTI JOIN vocabulary USING (term) GROUP BY comment_id)
    SELECT comment_id, split_name, coalesce(terms, []) AS terms, coalesce(weights, []) AS weights,
           coalesce(num_unseen, 0) AS num_unseen
    FROM processed LEFT JOIN known USING (comment_id) LEFT JOIN unseen USING (comment_id)
    WHERE split_name IN ('val', 'test')"""

ASSEMBLE_FEATURES = f"""{with_vocabulary()}
    SELECT comment_id, split_name, category, (SELECT count(*) + 4 FROM vocabulary)::INT AS num_features,
           feature_indices, feature_values
    FROM processed JOIN ({feature_vectors_sql("processed", "found", "comment_id")}) USING (comment_id)"""

FEATURE_SPACE_SHAPES = f"""{with_vocabulary()},
    shapes AS (SELECT max_ngram, unnest(range(1000, 10001, 1000))::INT AS max_features
               FROM (SELECT unnest([1, 2, 3]) AS max_ngram)),
    kept AS (SELECT max_ngram, max_features, term FROM shapes JOIN ranked ON ngram_size <= max_ngram
             QUALIFY row_number() OVER (PARTITION BY max_ngram, max_features ORDER BY term_rank)
                     <= max_features)
    SELECT max_ngram, max_features, count(DISTINCT term)::INT AS text_features,
           text_features + 4 AS total_features,
           (SELECT count(*) FROM processed WHERE split_name = 'train') AS train_rows,
           count(*) FILTER (split_name = 'train') AS nonzero_cells,
           (SELECT count(*) FROM processed WHERE split_name = 'val')
               - count(DISTINCT comment_id) FILTER (split_name = 'val') AS empty_val_rows
    FROM kept JOIN (SELECT DISTINCT * FROM found) USING (term) GROUP BY max_ngram, max_features"""
