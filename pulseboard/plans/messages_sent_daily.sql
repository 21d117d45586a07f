-- Messages sent and distinct recipients per day, sender and profile.
SELECT CAST(time AS DATE) AS event_date, user_id, gender, age, os,
       count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
FROM message_actions
GROUP BY ALL
