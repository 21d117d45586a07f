-- Sent groups with received counts on each user's first profile, plus receive-only users.
WITH sent AS (
    SELECT CAST(time AS DATE) AS event_date, user_id, gender, age, os,
           count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
    FROM message_actions GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_date, user_id
                                 ORDER BY gender ASC NULLS LAST, age ASC NULLS LAST, os ASC NULLS LAST) AS rn
    FROM sent),
recv AS (
    SELECT CAST(time AS DATE) AS event_date, receiver_id AS user_id,
           count(*) AS messages_received, count(DISTINCT user_id) AS users_received
    FROM message_actions WHERE receiver_id IS NOT NULL GROUP BY 1, 2)
SELECT r.event_date, r.user_id, r.gender, r.age, r.os, r.messages_sent, r.users_sent,
       CAST(CASE WHEN r.rn = 1 THEN coalesce(v.messages_received, 0) ELSE 0 END AS BIGINT) AS messages_received,
       CAST(CASE WHEN r.rn = 1 THEN coalesce(v.users_received, 0) ELSE 0 END AS BIGINT) AS users_received
FROM ranked r LEFT JOIN recv v ON r.event_date = v.event_date AND r.user_id = v.user_id
UNION ALL
SELECT v.event_date, v.user_id, NULL, NULL, NULL, 0, 0, v.messages_received, v.users_received
FROM recv v
WHERE NOT EXISTS (SELECT 1 FROM sent s WHERE s.event_date = v.event_date AND s.user_id = v.user_id)
