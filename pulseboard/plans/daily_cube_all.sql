-- The cube of 2025-10-04 over every user seen in either log; missing profile values as 'unknown'.
WITH u AS (
WITH f AS (
    SELECT CAST(time AS DATE) AS event_date, user_id, gender, age, os,
           count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views,
           count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes
    FROM feed_actions GROUP BY ALL),
s AS (
    SELECT CAST(time AS DATE) AS event_date, user_id, gender, age, os,
           count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
    FROM message_actions GROUP BY ALL),
g AS (
    SELECT coalesce(f.event_date, s.event_date) AS event_date, coalesce(f.user_id, s.user_id) AS user_id,
           CASE WHEN f.user_id IS NOT NULL THEN f.gender ELSE s.gender END AS gender,
           CASE WHEN f.user_id IS NOT NULL THEN f.age ELSE s.age END AS age,
           CASE WHEN f.user_id IS NOT NULL THEN f.os ELSE s.os END AS os,
           coalesce(f.views, 0) AS views, coalesce(f.likes, 0) AS likes,
           coalesce(s.messages_sent, 0) AS messages_sent, coalesce(s.users_sent, 0) AS users_sent
    FROM f FULL JOIN s
      ON f.event_date = s.event_date AND f.user_id = s.user_id AND f.gender IS NOT DISTINCT FROM s.gender
     AND f.age IS NOT DISTINCT FROM s.age AND f.os IS NOT DISTINCT FROM s.os),
k AS (
    SELECT *, row_number() OVER (PARTITION BY event_date, user_id
                                 ORDER BY gender ASC NULLS LAST, age ASC NULLS LAST, os ASC NULLS LAST) AS rn
    FROM g),
r AS (
    SELECT CAST(time AS DATE) AS event_date, receiver_id AS user_id,
           count(*) AS messages_received, count(DISTINCT user_id) AS users_received
    FROM message_actions WHERE receiver_id IS NOT NULL GROUP BY 1, 2)
SELECT k.event_date, k.user_id, k.gender, k.age, k.os,
       CAST(k.views AS BIGINT) AS views, CAST(k.likes AS BIGINT) AS likes,
       CAST(k.messages_sent AS BIGINT) AS messages_sent, CAST(k.users_sent AS BIGINT) AS users_sent,
       CAST(CASE WHEN k.rn = 1 THEN coalesce(r.messages_received, 0) ELSE 0 END AS BIGINT) AS messages_received,
       CAST(CASE WHEN k.rn = 1 THEN coalesce(r.users_received, 0) ELSE 0 END AS BIGINT) AS users_received
FROM k LEFT JOIN r ON k.event_date = r.event_date AND k.user_id = r.user_id
UNION ALL
SELECT r.event_date, r.user_id, NULL, NULL, NULL, 0, 0, 0, 0, r.messages_received, r.users_received
FROM r WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.event_date = r.event_date AND g.user_id = r.user_id)
)
SELECT event_date, dimension, dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received,
       CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM (
    SELECT event_date, 'gender' AS dimension, coalesce(CAST(gender AS VARCHAR), 'unknown') AS dimension_value,
           views, likes, messages_received, messages_sent, users_received, users_sent FROM u WHERE event_date = DATE '2025-10-04'
    UNION ALL
    SELECT event_date, 'age' AS dimension, coalesce(CAST(age AS VARCHAR), 'unknown') AS dimension_value,
           views, likes, messages_received, messages_sent, users_received, users_sent FROM u WHERE event_date = DATE '2025-10-04'
    UNION ALL
    SELECT event_date, 'os' AS dimension, coalesce(CAST(os AS VARCHAR), 'unknown') AS dimension_value,
           views, likes, messages_received, messages_sent, users_received, users_sent FROM u WHERE event_date = DATE '2025-10-04'
)
GROUP BY 1, 2, 3
