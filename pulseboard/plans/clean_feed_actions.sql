-- Feed rows whose normalised action is a view or like, distinct after the action is normalised.
SELECT DISTINCT user_id, post_id, lower(trim(action)) AS action, time, gender, age, country, city, os, source, exp_group,
       CAST(time AS DATE) AS event_date
FROM feed_actions
WHERE lower(trim(action)) IN ('view', 'like')
