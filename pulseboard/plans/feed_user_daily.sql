-- Views and likes per day, user and reported profile.
SELECT CAST(time AS DATE) AS event_date, user_id, gender, age, os,
       count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views,
       count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes
FROM feed_actions
GROUP BY ALL
