"""DuckDB reference queries for the corpus jobs expressible in plain SQL. Ids must be unique and non-null."""

FIND_BENCHMARK_ITEMS = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), bare AS (
    SELECT is_item, id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D[:punct:]]+'
    ) AS words
    FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS shingle
    FROM bare
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), matches AS (
    SELECT id AS doc_id, item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item
    GROUP BY id, item_id, size
    HAVING containment >= 0.8
)
SELECT doc_id,
    count(containment) > 0 AS contaminated,
    count(containment)::INT AS n_items,
    coalesce(max(containment), 0) AS containment,
    coalesce(list(item_id ORDER BY item_id) FILTER (containment IS NOT NULL), []) AS item_ids
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""

# CTEs that merge the length-50 ``repeated`` windows into spans and list the gaps around them (gaps and islands).
_GAPS = """
islands AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY doc_id ORDER BY start) AS span
    FROM (
        SELECT *, coalesce(start - lag(start) OVER (PARTITION BY doc_id ORDER BY start) > 50, true) AS opens
        FROM repeated
    )
), spans AS (
    SELECT doc_id, min(start) AS start, max(start) + 50 AS stop FROM islands GROUP BY doc_id, span
    UNION ALL SELECT doc_id, size, size FROM texts
), gaps AS (
    SELECT doc_id, lag(stop, 1, 0) OVER (PARTITION BY doc_id ORDER BY start) AS low, start AS high FROM spans
)"""

REMOVE_REPEATED_BYTES = f"""
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(digits) // 2 AS size FROM documents
), repeated AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, unhex(digits) AS bytes, unnest(range(size - 49)) AS start FROM texts)
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY bytes[start + 1:start + 50])
), {_GAPS}
SELECT doc_id,
    size AS n_bytes,
    (size - sum(high - low))::BIGINT AS n_removed,
    count(*) - 1 AS n_spans,
    sha256(unhex(string_agg(substr(digits, 2 * low + 1, 2 * (high - low)), '' ORDER BY low))) AS kept_sha256
FROM texts JOIN gaps USING (doc_id)
GROUP BY doc_id, size
"""

REMOVE_REPEATED_PASSAGES = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words, len(words) AS size
    FROM documents
), repeated AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, words, unnest(range(size - 49)) AS start FROM texts)
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY array_to_string(words[start + 1:start + 50], ' '))
), {_GAPS}
SELECT doc_id,
    size AS n_words,
    (size - sum(high - low))::BIGINT AS n_removed,
    sha256(coalesce(
        string_agg(array_to_string(words[low + 1:high], ' '), ' ' ORDER BY low) FILTER (high > low), ''
    )) AS kept_sha256
FROM texts JOIN gaps USING (doc_id)
GROUP BY doc_id, size
"""
