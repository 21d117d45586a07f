-- The ten most viewed posts of each day, ties by smaller post_id.
WITH p AS (
    SELECT CAST(time AS DATE) AS date, post_id,
           count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views,
           count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes
    FROM feed_actions WHERE post_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY views DESC, post_id) AS rank FROM p)
SELECT date, CAST(rank AS INTEGER) AS rank, post_id, views, likes,
       CASE WHEN views = 0 THEN NULL ELSE likes / views END AS ctr
FROM r WHERE rank <= 10
