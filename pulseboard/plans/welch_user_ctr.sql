-- Welch's t-test of user CTR between the groups of every experiment.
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
users AS (SELECT *, CASE WHEN views = 0 THEN NULL ELSE likes / views END AS ctr FROM ur),
s AS (SELECT experiment_id, side, ctr AS value FROM users),
mom AS (
    SELECT experiment_id,
           count(value) FILTER (WHERE side = 'a') AS n_a, count(value) FILTER (WHERE side = 'b') AS n_b,
           avg(value) FILTER (WHERE side = 'a') AS mean_a, avg(value) FILTER (WHERE side = 'b') AS mean_b,
           var_samp(value) FILTER (WHERE side = 'a') AS var_a, var_samp(value) FILTER (WHERE side = 'b') AS var_b
    FROM s WHERE value IS NOT NULL GROUP BY 1),
tt AS (
    SELECT *, CASE WHEN n_a >= 2 AND n_b >= 2 AND (var_a > 0 OR var_b > 0)
                   THEN (mean_a - mean_b) / sqrt(var_a / n_a + var_b / n_b) END AS t_stat,
              CASE WHEN n_a >= 2 AND n_b >= 2 AND (var_a > 0 OR var_b > 0)
                   THEN pow(var_a / n_a + var_b / n_b, 2)
                        / (pow(var_a / n_a, 2) / (n_a - 1) + pow(var_b / n_b, 2) / (n_b - 1)) END AS df
    FROM mom),
steps AS (SELECT unnest(range(0, 2001)) AS i),
dens AS (
    SELECT tt.experiment_id,
           sum(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
               * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(df * pi())
               * pow(1 + pow(abs(t_stat) * i / 2000, 2) / df, -(df + 1) / 2) * abs(t_stat) / 2000 / 3) AS area
    FROM tt, steps WHERE tt.t_stat IS NOT NULL GROUP BY 1),
welch AS (
    SELECT e.experiment_id, coalesce(n_a, 0) AS n_a, coalesce(n_b, 0) AS n_b, mean_a, mean_b, t_stat, df,
           CASE WHEN t_stat IS NOT NULL THEN greatest(0.0, 1 - 2 * area) END AS p_value
    FROM ex e LEFT JOIN tt USING (experiment_id) LEFT JOIN dens USING (experiment_id))
SELECT * FROM welch
