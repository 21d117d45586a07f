-- Mean, 95% percentile interval and share positive of the Poisson-bootstrap CTR difference.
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
r AS (SELECT experiment_id, exp_group, side, user_id, likes, views, unnest(range(0, 2000)) AS replicate FROM users),
x AS (SELECT *, ('0x' || substr(md5('0:' || exp_group || ':' || user_id || ':' || replicate), 1, 8))::UBIGINT AS x FROM r),
w AS (SELECT *, (CASE WHEN x >= 1580030168 THEN 1 ELSE 0 END) + (CASE WHEN x >= 3160060337 THEN 1 ELSE 0 END) + (CASE WHEN x >= 3950075421 THEN 1 ELSE 0 END) + (CASE WHEN x >= 4213413783 THEN 1 ELSE 0 END) + (CASE WHEN x >= 4279248373 THEN 1 ELSE 0 END) + (CASE WHEN x >= 4292415291 THEN 1 ELSE 0 END) + (CASE WHEN x >= 4294609777 THEN 1 ELSE 0 END) + (CASE WHEN x >= 4294923276 THEN 1 ELSE 0 END) + (CASE WHEN x >= 4294962463 THEN 1 ELSE 0 END) + (CASE WHEN x >= 4294966817 THEN 1 ELSE 0 END) + (CASE WHEN x >= 4294967252 THEN 1 ELSE 0 END) + (CASE WHEN x >= 4294967292 THEN 1 ELSE 0 END) AS w FROM x),
reps AS (SELECT experiment_id, side, replicate,
                CASE WHEN sum(w * views) = 0 THEN NULL ELSE sum(w * likes) / sum(w * views) END AS ctr
         FROM w GROUP BY 1, 2, 3),
pairs AS (SELECT experiment_id, replicate, max(ctr) FILTER (WHERE side = 'a') - max(ctr) FILTER (WHERE side = 'b') AS diff
          FROM reps GROUP BY 1, 2
          HAVING max(ctr) FILTER (WHERE side = 'a') IS NOT NULL AND max(ctr) FILTER (WHERE side = 'b') IS NOT NULL)
SELECT e.experiment_id, count(diff) AS replicates, avg(diff) AS mean_diff,
       quantile_cont(diff, 0.025) AS lower, quantile_cont(diff, 0.975) AS upper,
       avg(CASE WHEN diff > 0 THEN 1.0 ELSE 0.0 END) AS share_positive
FROM ex e LEFT JOIN pairs USING (experiment_id) GROUP BY e.experiment_id
