-- Headline KPIs of 2025-10-04 and the report text.
WITH k AS (
    SELECT count(DISTINCT user_id) AS dau,
           count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views,
           count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes
    FROM feed_actions WHERE CAST(time AS DATE) = DATE '2025-10-04'),
c AS (SELECT *, CASE WHEN views = 0 THEN NULL ELSE likes / views END AS ctr FROM k)
SELECT DATE '2025-10-04' AS report_date, dau, views, likes, ctr,
       'Feed 2025-10-04: DAU ' || dau || ', views ' || views || ', likes ' || likes || ', CTR '
       || coalesce(printf('%.2f', floor(ctr * 100 + 0.5) / 100), 'n/a') AS text
FROM c
