-- Users seen in two or more experiment groups.
SELECT user_id, list_sort(list(DISTINCT exp_group)) AS groups, count(*) AS n_rows
FROM feed_actions WHERE exp_group IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT exp_group) >= 2
