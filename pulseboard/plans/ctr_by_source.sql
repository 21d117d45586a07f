-- Daily active users, views, likes and CTR by each user's first acquisition source.
WITH s AS (
    SELECT user_id,
           coalesce((min(struct_pack(t := time, s := source)) FILTER (WHERE source IS NOT NULL)).s, 'unknown') AS source
    FROM feed_actions GROUP BY user_id),
d AS (
    SELECT CAST(time AS DATE) AS date, user_id,
           count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views,
           count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes
    FROM feed_actions GROUP BY 1, 2)
SELECT date, source, count(*) AS users, CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CASE WHEN sum(views) = 0 THEN NULL ELSE sum(likes) / sum(views) END AS ctr
FROM d JOIN s USING (user_id) GROUP BY 1, 2
