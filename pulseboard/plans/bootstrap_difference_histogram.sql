-- Difference between the groups' Poisson-bootstrap replicate CTRs, in bins per experiment.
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
g AS (SELECT experiment_id, side, replicate, sum(w * likes) / sum(w * views) AS v
      FROM w GROUP BY 1, 2, 3 HAVING sum(w * views) > 0),
hv AS (SELECT a.experiment_id, a.v - b.v AS v
       FROM g a JOIN g b USING (experiment_id, replicate) WHERE a.side = 'a' AND b.side = 'b'),
st AS (SELECT experiment_id, count(*) AS n, min(v) AS lo, max(v) AS hi,
              quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
       FROM hv GROUP BY 1),
kk AS (
    SELECT *, CASE WHEN hi > lo THEN CAST(greatest(1, ceil((hi - lo) /
                  CASE WHEN q3 - q1 > 0 THEN least((hi - lo) / (log2(n) + 1), 2 * (q3 - q1) * pow(n, -1.0 / 3))
                       ELSE (hi - lo) / (log2(n) + 1) END)) AS INTEGER) ELSE 1 END AS k
    FROM st),
grid AS (
    SELECT experiment_id, lo, hi, k, unnest(range(0, k)) AS bin FROM kk),
placed AS (
    SELECT hv.experiment_id,
           CASE WHEN kk.hi > kk.lo THEN least(kk.k - 1, CAST(floor((hv.v - kk.lo) * kk.k / (kk.hi - kk.lo)) AS INTEGER))
                ELSE 0 END AS bin, count(*) AS c
    FROM hv hv JOIN kk USING (experiment_id) GROUP BY 1, 2)
SELECT grid.experiment_id, CAST(grid.bin AS INTEGER) AS bin,
       CASE WHEN hi > lo THEN lo + bin * ((hi - lo) / k) ELSE lo END AS lower,
       CASE WHEN hi > lo THEN lo + (bin + 1) * ((hi - lo) / k) ELSE lo END AS upper,
       CAST(coalesce(placed.c, 0) AS BIGINT) AS replicates
FROM grid LEFT JOIN placed USING (experiment_id, bin)
