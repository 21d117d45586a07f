-- Daily users of the feed only, of the messenger only (senders) and of both.
WITH f AS (SELECT DISTINCT CAST(time AS DATE) AS date, user_id FROM feed_actions),
m AS (SELECT DISTINCT CAST(time AS DATE) AS date, user_id FROM message_actions),
b AS (SELECT coalesce(f.date, m.date) AS date, f.user_id AS fu, m.user_id AS mu
      FROM f FULL JOIN m ON f.date = m.date AND f.user_id = m.user_id)
SELECT date, count(*) FILTER (WHERE fu IS NOT NULL AND mu IS NULL) AS feed_only,
       count(*) FILTER (WHERE fu IS NULL AND mu IS NOT NULL) AS messenger_only,
       count(*) FILTER (WHERE fu IS NOT NULL AND mu IS NOT NULL) AS both
FROM b GROUP BY 1
