-- Distinct senders and messages with a recipient per quarter-hour bucket with message rows.
SELECT ts, CAST(ts AS DATE) AS date, strftime(ts, '%H:%M') AS hm, users_msg, messages
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts,
           count(DISTINCT user_id) AS users_msg,
           count(receiver_id) AS messages
    FROM message_actions GROUP BY 1
)
