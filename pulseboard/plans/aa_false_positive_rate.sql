-- Share of A/A subsample t-tests significant at 5% per A/A experiment.
WITH ex AS (SELECT * FROM experiments WHERE kind = 'aa'),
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
r AS (SELECT experiment_id, exp_group, side, user_id, ctr, unnest(range(0, 1000)) AS repeat
      FROM users WHERE ctr IS NOT NULL),
x AS (SELECT *, ('0x' || substr(md5('0:' || exp_group || ':' || user_id || ':' || repeat), 1, 8))::UBIGINT AS x FROM r),
picked AS (
    SELECT experiment_id, repeat, side, ctr AS value FROM x
    QUALIFY row_number() OVER (PARTITION BY experiment_id, exp_group, repeat ORDER BY x, user_id) <= 500),
base AS (SELECT DISTINCT experiment_id, repeat FROM picked),
mom AS (
    SELECT experiment_id, repeat,
           count(value) FILTER (WHERE side = 'a') AS n_a, count(value) FILTER (WHERE side = 'b') AS n_b,
           avg(value) FILTER (WHERE side = 'a') AS mean_a, avg(value) FILTER (WHERE side = 'b') AS mean_b,
           var_samp(value) FILTER (WHERE side = 'a') AS var_a, var_samp(value) FILTER (WHERE side = 'b') AS var_b
    FROM picked WHERE value IS NOT NULL GROUP BY experiment_id, repeat),
tt AS (
    SELECT *, CASE WHEN n_a >= 2 AND n_b >= 2 AND (var_a > 0 OR var_b > 0)
                   THEN (mean_a - mean_b) / sqrt(var_a / n_a + var_b / n_b) END AS t_stat,
              CASE WHEN n_a >= 2 AND n_b >= 2 AND (var_a > 0 OR var_b > 0)
                   THEN pow(var_a / n_a + var_b / n_b, 2)
                        / (pow(var_a / n_a, 2) / (n_a - 1) + pow(var_b / n_b, 2) / (n_b - 1)) END AS df
    FROM mom),
steps AS (SELECT unnest(range(0, 2001)) AS i),
dens AS (
    SELECT experiment_id, repeat,
           sum(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
               * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(df * pi())
               * pow(1 + pow(abs(t_stat) * i / 2000, 2) / df, -(df + 1) / 2) * abs(t_stat) / 2000 / 3) AS area
    FROM tt, steps WHERE tt.t_stat IS NOT NULL GROUP BY experiment_id, repeat),
welch AS (
    SELECT b.experiment_id, b.repeat, coalesce(n_a, 0) AS n_a, coalesce(n_b, 0) AS n_b, mean_a, mean_b,
           t_stat, df, CASE WHEN t_stat IS NOT NULL THEN greatest(0.0, 1 - 2 * area) END AS p_value
    FROM base b LEFT JOIN tt ON b.experiment_id = tt.experiment_id AND b.repeat = tt.repeat LEFT JOIN dens ON b.experiment_id = dens.experiment_id AND b.repeat = dens.repeat)
SELECT e.experiment_id, count(p_value) AS repeats, count(*) FILTER (WHERE p_value < 0.05) AS significant,
       CASE WHEN count(p_value) = 0 THEN NULL ELSE count(*) FILTER (WHERE p_value < 0.05) / count(p_value) END AS share
FROM ex e LEFT JOIN welch w USING (experiment_id) GROUP BY e.experiment_id
