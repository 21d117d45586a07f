-- Distinct users per compared group and in the whole period of each experiment.
WITH ex AS (SELECT * FROM experiments),
g AS (SELECT experiment_id, unnest(list_distinct([group_a, group_b])) AS exp_group FROM ex),
gu AS (
    SELECT e.experiment_id, f.exp_group, count(DISTINCT f.user_id) AS users
    FROM feed_actions f JOIN ex e ON f.exp_group IN (e.group_a, e.group_b)
     AND CAST(f.time AS DATE) BETWEEN e.start_date AND e.end_date GROUP BY 1, 2),
pu AS (
    SELECT e.experiment_id, count(DISTINCT f.user_id) AS period_users
    FROM feed_actions f JOIN ex e ON CAST(f.time AS DATE) BETWEEN e.start_date AND e.end_date GROUP BY 1)
SELECT g.experiment_id, g.exp_group, CAST(coalesce(users, 0) AS BIGINT) AS users,
       CAST(coalesce(period_users, 0) AS BIGINT) AS period_users
FROM g LEFT JOIN gu USING (experiment_id, exp_group) LEFT JOIN pu USING (experiment_id)
