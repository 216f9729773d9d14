"""DuckDB SQL fragments for shared job inputs, used by the other ``_sql`` modules.

The SQL is deliberately naive so that it shares no optimisations with the Spark implementation.
"""

# Regex character class body matching Unicode White_Space and the four ASCII separators.
WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

HTTP_URL_PATTERN = "'https?://[!a-z$-_]+'"
WWW_URL_PATTERN = r"'www\.[!a-z$-_]+'"
KNOWN_LABEL = "sentiment IN ('neutral', 'positive', 'negative')"
CATEGORY = "CASE sentiment WHEN 'neutral' THEN 0 WHEN 'positive' THEN 1 WHEN 'negative' THEN 2 END"


def lower(text: str) -> str:
    """Apply full Unicode lowercasing; DuckDB's built-in mishandles dotted capital I and final sigma."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    case_ignorable = r"\p{Mn}\p{Cf}\p{Lm}\p{Sk}''.:’"
    final_sigma = f"([{cased}][{case_ignorable}]*)Σ([{case_ignorable}]*(?:[^{cased}{case_ignorable}]|$))"
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '{final_sigma}', '\1ς\2', 'g'))"


def is_blank(text: str) -> str:
    """Check whether the text is empty or contains only whitespace."""
    return f"regexp_full_match({text}, '[{WHITESPACE_CHARS}]*')"


def strip(text: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def words(text: str) -> str:
    """Split the text on whitespace into a list of words."""
    return f"regexp_extract_all({text}, '[^{WHITESPACE_CHARS}]+')"


def keep_plain_chars(text: str) -> str:
    """Keep only ASCII letters, digits, whitespace and the punctuation ``!?.,``."""
    return f"regexp_replace({text}, '[^A-Za-z0-9!?.,{WHITESPACE_CHARS}]', '', 'g')"


def remove_urls(text: str) -> str:
    """Lowercase the text and remove URLs."""
    return f"regexp_replace(regexp_replace({lower(text)}, {HTTP_URL_PATTERN}, '', 'g'), {WWW_URL_PATTERN}, '', 'g')"


def unicode_tokens(text: str) -> str:
    """Extract lowercase tokens of two or more Unicode word characters from raw text."""
    return rf"regexp_extract_all({lower(text)}, '[\pL\pN_]{{2,}}')"


def terms(source: str, tokens: str, key: str = "comment_id", max_ngram: int = 3) -> str:
    """Build a query with one row per n-gram occurrence: the key, ``ngram_size`` and ``term``."""
    return f"""
        FROM (SELECT {key}, unnest([1, 2, 3]) AS ngram_size,
                     unnest([one, one || ' ' || two, one || ' ' || two || ' ' || three]) AS term
              FROM (SELECT *, lead(one) OVER in_text AS two, lead(one, 2) OVER in_text AS three
                    FROM (SELECT {key}, unnest({tokens}) AS one, generate_subscripts({tokens}, 1) AS place
                          FROM {source})
                    WINDOW in_text AS (PARTITION BY {key} ORDER BY place)))
        WHERE term IS NOT NULL AND ngram_size <= {max_ngram}"""


def clean_terms(source: str, key: str = "comment_id", max_ngram: int = 3) -> str:
    """Build a query for the n-gram occurrences in the source's ``clean_comment`` column."""
    return terms(
        source, "regexp_extract_all(clean_comment, '[a-z0-9]{2,}')", key, max_ngram
    )


def lemmas(source: str) -> str:
    """Build a query mapping each distinct ``word`` to its ``lemma`` by trying every suffix rule."""
    return f"""
        WITH seen AS (SELECT DISTINCT word FROM {source}),
        endings(plural, singular) AS (
            VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'),
                   ('ches', 'ch'), ('shes', 'sh'), ('men', 'man'), ('ies', 'y')),
        candidates AS (
            SELECT word, word AS candidate FROM seen
            UNION ALL SELECT word, noun FROM seen JOIN noun_lexicon ON irregular_form = word
            UNION ALL SELECT word, left(word, length(word) - length(plural)) || singular
            FROM seen JOIN endings ON ends_with(word, plural)
            WHERE NOT EXISTS (SELECT 1 FROM noun_lexicon WHERE irregular_form = word))
        SELECT word, coalesce(first(candidate ORDER BY length(candidate), candidate <> word, candidate),
                              word) AS lemma
        FROM seen LEFT JOIN (FROM candidates WHERE candidate IN (SELECT noun FROM noun_lexicon)) USING (word)
        GROUP BY word"""


REMOVABLE_STOP_WORDS = """(SELECT word FROM stop_words
    WHERE list_name = 'cleaning' AND word NOT IN ('not', 'but', 'however', 'no', 'yet'))"""


def with_clean_comment(
    source: str, normalised_text: str = keep_plain_chars(remove_urls("comment_text"))
) -> str:
    """Build a query that adds a ``clean_comment`` column to the source."""
    return f"""
        WITH texts AS (SELECT comment_text, {words(normalised_text)} AS parts
                       FROM (SELECT DISTINCT comment_text FROM {source})),
        kept AS (FROM (SELECT comment_text, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
                       FROM texts)
                 WHERE lower(word) NOT IN {REMOVABLE_STOP_WORDS}),
        joined AS (SELECT comment_text, string_agg(lemma, ' ' ORDER BY place) AS lemma_text
                   FROM kept JOIN ({lemmas("kept")}) USING (word) GROUP BY comment_text)
        SELECT s.*, CASE WHEN s.comment_text IS NOT NULL THEN coalesce(lemma_text, '') END AS clean_comment
        FROM {source} s LEFT JOIN joined USING (comment_text)"""


def count_words_in_list(text: str, word_list: str) -> str:
    """Count the words in the text that appear in ``word_list``."""
    return f"(SELECT count(*) FROM unnest({words(text)}) AS found(part) WHERE part IN {word_list})::INT"


def feature_record(text: str) -> str:
    """Build the select list of numeric features and cleaned text for :func:`with_clean_comment` rows."""
    return f"""
        len({words(text)})::INT AS word_count, {count_words_in_list(text, REMOVABLE_STOP_WORDS)} AS num_stop_words,
        length({text})::INT AS num_chars, clean_comment, length(clean_comment)::INT AS num_chars_cleaned"""


def processed(raw_splits: str) -> str:
    """Build a query that preprocesses the raw splits."""
    return f"""
        WITH distinct_in_split AS (
            SELECT min(comment_id) AS comment_id, split_name, comment_text, sentiment FROM {raw_splits}
            WHERE comment_text IS NOT NULL AND sentiment IS NOT NULL GROUP BY ALL)
        SELECT comment_id, split_name, {feature_record("comment_text")}, {CATEGORY} AS category
        FROM ({with_clean_comment("distinct_in_split")}) WHERE clean_comment <> ''"""


PROCESSED_SPLITS = processed("split_comments")

DISTINCT_COMMENTS = """(
    SELECT min(comment_id) AS comment_id, comment_text, sentiment FROM raw_comments
    WHERE comment_text IS NOT NULL AND sentiment IS NOT NULL GROUP BY comment_text, sentiment)"""
