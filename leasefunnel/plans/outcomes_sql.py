"""DuckDB statements that state what the reports on won and lost deals return."""

from leasefunnel.plans.activity_sql import ACTIVITY_ROWS, FIRST_CLOSE_PER_DEAL

CREDIT_PER_USER = f"""
WITH {ACTIVITY_ROWS},
won AS (
    SELECT f.deal_id, a.deal_task_id, a.comment_id, a.comment_user_id AS closer
    FROM ({FIRST_CLOSE_PER_DEAL}) f JOIN activity a ON a.comment_id = f.close_comment_id WHERE f.close_status = 'win'
),
staff AS (
    SELECT DISTINCT w.deal_id, w.closer, a.comment_user_id AS user_id
    FROM won w JOIN activity a ON a.deal_id = w.deal_id AND a.comment_user_id IS NOT NULL
        AND (coalesce(a.deal_task_id, 0), a.comment_id) <= (coalesce(w.deal_task_id, 0), w.comment_id)
),
shares AS (
    SELECT deal_id, closer, user_id, 1 / count(*) OVER (PARTITION BY deal_id) AS share FROM staff
    UNION ALL SELECT deal_id, closer, NULL, 1 FROM won WHERE deal_id NOT IN (SELECT deal_id FROM staff)
)
SELECT user_id, count(*) AS won_deals, sum(share) AS credit, count(*) FILTER (closer IS NOT DISTINCT FROM user_id) AS recorded_wins
FROM shares GROUP BY user_id
"""

WORDS_ON_CLOSED_DEALS = f"""
WITH {ACTIVITY_ROWS},
closed AS (SELECT deal_id, close_status = 'lose' AS lost FROM ({FIRST_CLOSE_PER_DEAL}) WHERE close_status IS NOT NULL),
words AS (
    SELECT DISTINCT a.deal_id, lost, lower(unnest(regexp_extract_all(c.text, '[\\p{{L}}\\p{{M}}]+'))) AS word
    FROM closed JOIN activity a ON a.deal_id = closed.deal_id JOIN crm_deal_comment c ON c.id = a.comment_id
    WHERE c.text NOT IN ('NaN', 'NaT')
)
SELECT word, count(*) FILTER (lost) AS lost_deals, count(*) FILTER (NOT lost) AS won_deals, avg(lost::INT) AS lost_share,
       avg(lost::INT) / nullif((SELECT avg(lost::INT) FROM closed), 0) AS lift
FROM words GROUP BY word
"""
