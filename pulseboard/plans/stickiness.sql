-- DAU, trailing 30-day active users and their ratio per day with feed rows.
WITH ud AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS d FROM feed_actions),
days AS (SELECT DISTINCT d FROM ud)
SELECT days.d AS date,
       (SELECT count(*) FROM ud WHERE ud.d = days.d) AS dau,
       (SELECT count(DISTINCT user_id) FROM ud WHERE ud.d BETWEEN days.d - INTERVAL 29 DAY AND days.d) AS mau,
       (SELECT count(*) FROM ud WHERE ud.d = days.d)
       / (SELECT count(DISTINCT user_id) FROM ud WHERE ud.d BETWEEN days.d - INTERVAL 29 DAY AND days.d) AS stickiness
FROM days
