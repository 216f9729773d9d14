"""DuckDB reference queries for the exact expected results of the exploration jobs."""

from moodmill.plans import inputs_sql as sql
from moodmill.plans.cleaning_sql import CLEAN_COMMENTS_CASED

_CLEANING_STOP_WORDS = "(SELECT word FROM stop_words WHERE list_name = 'cleaning')"
_TIDY_COMMENTS = f"""(
    SELECT *, replace({sql.strip("comment_text")}, chr(10), ' ') AS tidy_text FROM {sql.DISTINCT_COMMENTS})"""
_CASED_WORDS = f"(SELECT sentiment, unnest({sql.words('cased_text')}) AS word FROM ({CLEAN_COMMENTS_CASED}))"

EXPLORE_COMMENTS = f"""
    SELECT comment_id, sentiment, tidy_text, len({sql.words("tidy_text")})::INT AS word_count,
           {sql.count_words_in_list("tidy_text", _CLEANING_STOP_WORDS)} AS num_stop_words,
           length(tidy_text)::INT AS num_chars,
           (num_chars - length(translate(tidy_text, '.,!?;:"''()[]{{}}-', '')))::INT AS num_punctuation_chars
    FROM {_TIDY_COMMENTS}"""


def _unpivot_measures(measures: str) -> str:
    return (
        f"(UNPIVOT ({EXPLORE_COMMENTS}) ON {measures} INTO NAME measure VALUE amount)"
    )


DESCRIBE_MEASURES = f"""
    SELECT measure, count(*) AS num_rows, avg(amount) AS mean_value, stddev_samp(amount) AS std_dev,
           min(amount) AS min_value, quantile_cont(amount, 0.25) AS q1, median(amount) AS median,
           quantile_cont(amount, 0.75) AS q3, max(amount) AS max_value
    FROM {_unpivot_measures("word_count, num_chars, num_punctuation_chars")} GROUP BY measure"""

MEDIANS_BY_LABEL = f"""
    SELECT sentiment, count(*) AS num_rows, median(word_count) AS median_word_count,
           median(num_stop_words) AS median_stop_words
    FROM ({EXPLORE_COMMENTS}) GROUP BY sentiment"""

BOXPLOT_STATS = f"""
    WITH scoped AS (SELECT unnest(['all', 'label:' || sentiment]) AS scope, word_count
                    FROM ({EXPLORE_COMMENTS})),
    boxes AS (SELECT scope, quantile_cont(word_count, 0.25) AS q1, median(word_count) AS median,
                     quantile_cont(word_count, 0.75) AS q3,
                     q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
              FROM scoped GROUP BY scope)
    SELECT scope, count(*) AS num_rows, q1, median, q3,
           least(min(word_count) FILTER (word_count >= low), q1) AS whisker_low,
           greatest(max(word_count) FILTER (word_count <= high), q3) AS whisker_high,
           count(*) FILTER (word_count < low OR word_count > high) AS num_outliers,
           max(word_count) AS max_value
    FROM scoped JOIN boxes USING (scope) GROUP BY scope, q1, median, q3"""

MEASURE_HISTOGRAMS = f"""
    WITH amounts AS (FROM {_unpivot_measures("word_count, num_stop_words")}),
    ranges AS (SELECT measure, min(amount) AS low, greatest(max(amount) - low, 1) AS span
               FROM amounts GROUP BY measure),
    bins AS (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges)
    SELECT measure, bin_no, low + bin_no * span / 50 AS bin_start, bin_start + span / 50 AS bin_end,
           count(*) FILTER (least(50 * (amount - low) // span, 49) = bin_no) AS num_rows
    FROM bins JOIN amounts USING (measure) GROUP BY measure, bin_no, low, span"""

DENSITY_BY_LABEL = f"""
    WITH amounts AS (FROM {_unpivot_measures("word_count, num_stop_words")} WHERE {sql.KNOWN_LABEL}),
    widths AS (SELECT measure, sentiment, stddev_samp(amount) * pow(count(*), -0.2) AS h,
                      min(amount) - 3 * h AS low, max(amount) + 3 * h AS high
               FROM amounts GROUP BY measure, sentiment HAVING count(DISTINCT amount) > 1),
    grid AS (SELECT *, low + point_no * (high - low) / 199 AS x
             FROM (SELECT *, unnest(range(200))::INT AS point_no FROM widths))
    SELECT measure, sentiment, point_no, x, if(estimate < 1e-12, 0, estimate) AS density
    FROM (SELECT measure, sentiment, point_no, x,
                 avg(exp(-pow((x - amount) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS estimate
          FROM grid JOIN amounts USING (measure, sentiment) GROUP BY ALL)"""

CHAR_FREQUENCY = f"""
    WITH corpus AS (SELECT string_agg(tidy_text, ' ') AS whole FROM {_TIDY_COMMENTS}),
    stages AS (SELECT 'before' AS stage, whole FROM corpus
               UNION ALL SELECT 'after', {sql.keep_plain_chars("whole")} FROM corpus)
    SELECT stage, unicode(symbol) AS code_point, count(*) AS frequency
    FROM (SELECT stage, unnest(regexp_extract_all(whole, '(?s).')) AS symbol FROM stages) GROUP BY ALL"""

RARE_CHARACTERS = f"""
    SELECT code_point, chr(code_point) AS symbol, frequency,
           row_number() OVER (ORDER BY frequency, code_point DESC)::INT AS rarity_rank
    FROM ({CHAR_FREQUENCY}) WHERE stage = 'before' QUALIFY rarity_rank <= 50"""

TOP_STOP_WORDS = f"""
    SELECT word, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, word)::INT AS word_rank
    FROM (SELECT unnest({sql.words("comment_text")}) AS word FROM {sql.DISTINCT_COMMENTS})
    WHERE word IN {_CLEANING_STOP_WORDS} GROUP BY word QUALIFY word_rank <= 25"""

TOP_PHRASES = f"""
    WITH tokenised AS (
        SELECT comment_id, [part FOR part IN parts IF NOT list_contains(ignored, part)] AS kept
        FROM (SELECT comment_id, {sql.unicode_tokens("comment_text")} AS parts,
                     (SELECT list(word) FROM stop_words WHERE list_name = 'phrases') AS ignored
              FROM {sql.DISTINCT_COMMENTS}))
    SELECT ngram_size, term AS phrase, count(*) AS occurrences,
           row_number() OVER (PARTITION BY ngram_size ORDER BY count(*) DESC, term)::INT AS phrase_rank
    FROM ({sql.terms("tokenised", "kept")}) WHERE ngram_size > 1
    GROUP BY ngram_size, term QUALIFY phrase_rank <= 25"""

TOP_WORDS = f"""
    SELECT word, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, word)::INT AS word_rank
    FROM {_CASED_WORDS} GROUP BY word QUALIFY word_rank <= 50"""

TOP_WORDS_BY_LABEL = f"""
    SELECT word, count(*) FILTER (sentiment = 'negative') AS negative_count,
           count(*) FILTER (sentiment = 'neutral') AS neutral_count,
           count(*) FILTER (sentiment = 'positive') AS positive_count, count(*) AS total_count,
           row_number() OVER (ORDER BY count(*) DESC, word)::INT AS word_rank
    FROM {_CASED_WORDS} WHERE {sql.KNOWN_LABEL} GROUP BY word QUALIFY word_rank <= 20"""

WORD_CLOUD_WEIGHTS = f"""
    WITH found AS {_CASED_WORDS}
    SELECT scope, word, count(*) AS occurrences, count(*) / max(count(*)) OVER (PARTITION BY scope) AS weight
    FROM (SELECT 'all' AS scope, word FROM found UNION ALL FROM found WHERE {sql.KNOWN_LABEL})
    GROUP BY scope, word QUALIFY row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, word) <= 200"""
