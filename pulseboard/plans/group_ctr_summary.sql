-- Users, likes, views, mean user CTR and pooled CTR per experiment and group.
WITH ex AS (SELECT * FROM experiments),
ur AS (
    SELECT e.experiment_id, f.exp_group, CASE WHEN f.exp_group = e.group_a THEN 'a' ELSE 'b' END AS side,
           f.user_id,
           count(*) FILTER (WHERE lower(trim(f.action)) = 'like') AS likes,
           count(*) FILTER (WHERE lower(trim(f.action)) = 'view') AS views
    FROM feed_actions f
    JOIN ex e ON f.exp_group IN (e.group_a, e.group_b)
             AND CAST(f.time AS DATE) BETWEEN e.start_date AND e.end_date
    GROUP BY 1, 2, 3, 4),
users AS (SELECT *, CASE WHEN views = 0 THEN NULL ELSE likes / views END AS ctr FROM ur)
SELECT experiment_id, exp_group, count(*) AS users, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(views) AS BIGINT) AS views, avg(ctr) AS mean_ctr,
       CASE WHEN sum(views) = 0 THEN NULL ELSE sum(likes) / sum(views) END AS global_ctr
FROM users GROUP BY 1, 2
