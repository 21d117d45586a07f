-- Distinct message rows that name a recipient.
SELECT user_id, receiver_id, time, source, exp_group, gender, age, country, city, os,
       CAST(time AS DATE) AS event_date
FROM (SELECT DISTINCT * FROM message_actions)
WHERE receiver_id IS NOT NULL
