-- Histogram of user CTR per experiment group on shared equal-width bins.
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
v AS (SELECT experiment_id, exp_group, ctr FROM users WHERE ctr IS NOT NULL),
st AS (SELECT experiment_id, count(*) AS n, min(ctr) AS lo, max(ctr) AS hi,
              quantile_cont(ctr, 0.25) AS q1, quantile_cont(ctr, 0.75) AS q3
       FROM v GROUP BY 1),
kk AS (
    SELECT *, CASE WHEN hi > lo THEN CAST(greatest(1, ceil((hi - lo) /
                  CASE WHEN q3 - q1 > 0 THEN least((hi - lo) / (log2(n) + 1), 2 * (q3 - q1) * pow(n, -1.0 / 3))
                       ELSE (hi - lo) / (log2(n) + 1) END)) AS INTEGER) ELSE 1 END AS k
    FROM st),
grid AS (
    SELECT kk.experiment_id, g.exp_group, kk.lo, kk.hi, kk.k, unnest(range(0, kk.k)) AS bin
    FROM kk JOIN (SELECT experiment_id, unnest(list_distinct([group_a, group_b])) AS exp_group FROM ex) g
      USING (experiment_id)),
placed AS (
    SELECT v.experiment_id, v.exp_group,
           CASE WHEN kk.hi > kk.lo THEN least(kk.k - 1, CAST(floor((v.ctr - kk.lo) * kk.k / (kk.hi - kk.lo)) AS INTEGER))
                ELSE 0 END AS bin, count(*) AS users
    FROM v JOIN kk USING (experiment_id) GROUP BY 1, 2, 3)
SELECT grid.experiment_id, grid.exp_group, CAST(grid.bin AS INTEGER) AS bin,
       CASE WHEN hi > lo THEN lo + bin * ((hi - lo) / k) ELSE lo END AS lower,
       CASE WHEN hi > lo THEN lo + (bin + 1) * ((hi - lo) / k) ELSE lo END AS upper,
       CAST(coalesce(placed.users, 0) AS BIGINT) AS users
FROM grid LEFT JOIN placed USING (experiment_id, exp_group, bin)
