"""DuckDB SQL reference queries for the cleaning jobs."""

from moodmill.plans import inputs_sql as sql

_LOWERCASE_TEXT = sql.lower("comment_text")
_NORMALIZED_WORDS = sql.words(sql.keep_plain_chars(sql.remove_urls("comment_text")))

STRIP_URLS = f"""
    SELECT comment_id, {sql.remove_urls("comment_text")} AS stripped_text,
           (len(regexp_extract_all({_LOWERCASE_TEXT}, {sql.HTTP_URL_PATTERN}))
            + len(regexp_extract_all(regexp_replace({_LOWERCASE_TEXT}, {sql.HTTP_URL_PATTERN}, '', 'g'), {sql.WWW_URL_PATTERN}))
           )::INT AS num_links
    FROM raw_comments"""

NORMALIZE_TEXT = f"""
    SELECT comment_id, array_to_string({_NORMALIZED_WORDS}, ' ') AS normal_text FROM raw_comments"""

REMOVE_STOP_WORDS = f"""
    SELECT comment_id, array_to_string(kept, ' ') AS kept_text, (len(parts) - len(kept))::INT AS num_removed
    FROM (SELECT comment_id, parts, [part FOR part IN parts IF NOT list_contains(removable, part)] AS kept
          FROM (SELECT comment_id, {_NORMALIZED_WORDS} AS parts,
                       (SELECT list(word) FROM {sql.REMOVABLE_STOP_WORDS}) AS removable
                FROM raw_comments))"""

LEMMATIZE_WORDS = f"""
    WITH counted AS (
        SELECT word, count(*) AS occurrences
        FROM (SELECT unnest({sql.words("kept_text")}) AS word FROM ({REMOVE_STOP_WORDS})) GROUP BY word)
    SELECT word, lemma, occurrences FROM counted JOIN ({sql.lemmas("counted")}) USING (word)"""

CLEAN_COMMENTS = (
    f"SELECT comment_id, clean_comment FROM ({sql.with_clean_comment('raw_comments')})"
)

CLEAN_COMMENTS_CASED = f"""
    WITH with_plain_words AS (
        FROM {sql.DISTINCT_COMMENTS} WHERE NOT {sql.is_blank(sql.keep_plain_chars("comment_text"))})
    SELECT comment_id, sentiment, clean_comment AS cased_text
    FROM ({sql.with_clean_comment("with_plain_words", sql.keep_plain_chars("comment_text"))})"""

COMMENT_NGRAMS = f"""
    SELECT comment_id, term, ngram_size, count(*)::INT AS term_count
    FROM ({sql.terms("raw_comments", sql.unicode_tokens("comment_text"))}) GROUP BY ALL"""
