-- Daily senders, recipients, messages and messages per sender.
SELECT CAST(time AS DATE) AS date, count(DISTINCT user_id) AS senders, count(DISTINCT receiver_id) AS receivers,
       count(*) AS messages, count(*) / count(DISTINCT user_id) AS messages_per_sender
FROM message_actions GROUP BY 1
