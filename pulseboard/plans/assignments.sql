-- Distinct user to experiment-group pairs.
SELECT DISTINCT user_id, exp_group FROM feed_actions WHERE exp_group IS NOT NULL
