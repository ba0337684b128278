"""Reference SQL for the plans in ``tickframe.plans.news`` with exact results."""

from tickframe.plans.inputs_sql import (
    HEADLINES,
    NET_SCORES,
    finite_or_null,
    exponential_moving_average,
)


def _runs(text_expr: str, char_class: str) -> str:
    return f"[lower(run) FOR run IN regexp_extract_all(coalesce({text_expr}, ''), '[{char_class}]+')]"


_ENGLISH_ARTICLES = """
SELECT DISTINCT *, published_at::DATE AS published_date
FROM articles WHERE lang = 'en' AND title IS NOT NULL
"""

_TOKENIZED_ARTICLES = f"""
SELECT *, {_runs("title", "A-Za-z0-9")} AS in_title,
       {_runs("description", "A-Za-z0-9")} AS in_description
FROM ({_ENGLISH_ARTICLES})
"""

SEARCH_HEADLINES = f"""
WITH texts AS ({_TOKENIZED_ARTICLES}),
runs AS (
    SELECT article_id, unnest(in_title) AS run, true AS titled FROM texts
    UNION ALL
    SELECT article_id, unnest(in_description), false FROM texts)
SELECT ticker, article_id, title AS headline, published_date, outlet.outlet_name,
       count(*) FILTER (titled)::INT AS title_mentions,
       count(*) FILTER (NOT titled)::INT AS description_mentions
FROM runs
JOIN (SELECT DISTINCT ticker FROM watchlist WHERE strlen(ticker) = length(ticker))
  ON run = lower(ticker)
JOIN texts USING (article_id)
GROUP BY ALL
"""

INDEX_NEWS_ARCHIVE = f"""
WITH texts AS ({_TOKENIZED_ARTICLES}),
runs AS (
    SELECT article_id, published_date, unnest(in_title) AS term, true AS titled FROM texts
    UNION ALL
    SELECT article_id, published_date, unnest(in_description), false FROM texts)
SELECT term, article_id, published_date, count(*) FILTER (titled)::INT AS title_mentions,
       count(*) FILTER (NOT titled)::INT AS description_mentions
FROM runs GROUP BY ALL
"""

SEARCH_NEWS_INDEX = f"""
SELECT * FROM ({SEARCH_HEADLINES}) WHERE published_date BETWEEN '2025-06-15' AND '2025-08-29'
"""

RANK_HEADLINES_BY_RELEVANCE = f"""
WITH lengths AS (
    SELECT article_id,
           coalesce(len(in_title) / nullif(avg(len(in_title)) OVER (), 0), 0) AS t,
           coalesce(len(in_description) / nullif(avg(len(in_description)) OVER (), 0), 0) AS d
    FROM ({_TOKENIZED_ARTICLES})),
weighed AS (
    SELECT *,
           3 * title_mentions / (0.25 + 0.75 * t) + description_mentions / (0.25 + 0.75 * d) AS f,
           (title_mentions + description_mentions)
               / sum(title_mentions + description_mentions) OVER (PARTITION BY article_id) AS focus
    FROM ({SEARCH_HEADLINES}) JOIN lengths USING (article_id)),
stories AS (
    SELECT *, round(focus * f / (1.2 + f), 9) AS relevance FROM weighed
    QUALIFY row_number() OVER (
        PARTITION BY ticker, headline ORDER BY relevance DESC, published_date DESC, article_id) = 1)
SELECT ticker,
       row_number() OVER (PARTITION BY ticker
                          ORDER BY relevance DESC, published_date DESC, article_id)::INT AS place,
       article_id, headline, published_date, relevance
FROM stories QUALIFY place <= 100
"""

SCORE_HEADLINES = f"""
WITH titles AS (SELECT article_id, {_runs("title", "A-Za-z")} AS tokens FROM ({_ENGLISH_ARTICLES})),
logits AS (
    SELECT article_id, sum(neg_weight) AS a, sum(neu_weight) AS b, sum(pos_weight) AS c
    FROM (SELECT article_id, unnest(tokens[:128]) AS token FROM titles)
    JOIN token_weights USING (token) GROUP BY article_id)
SELECT article_id, least(len(tokens), 128)::INT AS tokens_used, len(tokens) > 128 AS truncated,
       1 / coalesce(1 + exp(b - a) + exp(c - a), 3) AS neg,
       1 / coalesce(1 + exp(a - b) + exp(c - b), 3) AS neu,
       1 / coalesce(1 + exp(a - c) + exp(b - c), 3) AS pos, pos - neg AS sentiment
FROM titles LEFT JOIN logits USING (article_id)
"""

SCORED_MENTIONS = f"""
SELECT ticker, article_id, headline, published_date, neg, neu, pos
FROM ({SEARCH_HEADLINES}) JOIN ({SCORE_HEADLINES}) USING (article_id)
"""

NEWS_SENTIMENT = f"""
SELECT * EXCLUDE (published_date), published_date, DATE '2025-08-29' AS run_date
FROM ({SCORED_MENTIONS})
WHERE published_date BETWEEN greatest(DATE '2025-06-15', run_date - 365) AND run_date
"""

RELEVANT_NEWS_SENTIMENT = f"""
WITH articles AS (
    SELECT * FROM main.articles WHERE published_at::DATE BETWEEN '2025-06-15' AND '2025-08-29')
SELECT * FROM ({NEWS_SENTIMENT})
SEMI JOIN ({RANK_HEADLINES_BY_RELEVANCE}) USING (ticker, article_id)
"""

TOPIC_NEWS_SENTIMENT = f"""
WITH texts AS (
    SELECT article_id, published_date,
           unnest(['stock market', 'economy', 'finance', 'earnings']) AS term,
           array_to_string(['|'] || {_runs("title", "A-Za-z")} || ['|']
                           || {_runs("description", "A-Za-z")} || ['|'], ' ') AS spaced
    FROM ({_ENGLISH_ARTICLES}) WHERE published_at IS NOT NULL)
SELECT term, published_date, count(*) AS article_count, avg(neg) AS neg, avg(neu) AS neu,
       avg(pos) AS pos, avg(sentiment) AS sentiment
FROM texts JOIN ({SCORE_HEADLINES}) USING (article_id)
WHERE contains(spaced, ' ' || term || ' ') GROUP BY term, published_date
"""

SENTIMENT_FILE_ROUND_TRIP = f"""
SELECT headline_id, ticker, published_at::DATE AS published_date, nullif(headline, '') AS headline,
       {finite_or_null("neg")} AS neg, {finite_or_null("neu")} AS neu, {finite_or_null("pos")} AS pos,
       {finite_or_null("pos")} - {finite_or_null("neg")} AS sentiment
FROM headline_scores
"""

DAILY_SENTIMENT = f"""
SELECT ticker, published_date, count(*) AS headlines, count(pos - neg) AS scored,
       avg(neg) AS neg, avg(neu) AS neu, avg(pos) AS pos, avg(pos - neg) AS sentiment
FROM (SELECT ticker, published_date, {finite_or_null("COLUMNS(['neg', 'neu', 'pos'])")} FROM ({HEADLINES}))
GROUP BY ticker, published_date
"""

HEADLINE_MOOD = f"""
SELECT ticker, published_at, headline_id, count(*) OVER so_far AS headline_no, score AS sentiment,
       {exponential_moving_average("score", "2 / 11")} AS mood_10, {exponential_moving_average("score", "2 / 51")} AS mood_50
FROM ({NET_SCORES})
WINDOW so_far AS (PARTITION BY ticker ORDER BY published_at, headline_id ROWS UNBOUNDED PRECEDING)
"""

EXTREME_HEADLINES = f"""
SELECT ticker, if(score > 0, 'positive', 'negative') AS side,
       row_number() OVER (
           PARTITION BY ticker, side ORDER BY abs(score) DESC, headline_id)::INT AS place,
       headline_id, headline, published_date, score AS sentiment
FROM ({NET_SCORES}) WHERE score <> 0 QUALIFY place <= 5
"""
