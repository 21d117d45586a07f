-- Smoothed, resampled and bucket-quantile CTR per group, on bins shared within each experiment and plot.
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
hb1 AS (SELECT DISTINCT user_id, CAST((CAST(user_id AS BIGINT) & 4294967295) AS UHUGEINT) AS k FROM users),
hb2 AS (SELECT user_id, xor(CAST(2870177450012600265 AS UHUGEINT), (k * CAST(11400714785074694791 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT)) AS h FROM hb1),
hb3 AS (SELECT user_id, ((((h << 23) % CAST(18446744073709551616 AS UHUGEINT)) | (h >> 41)) * CAST(14029467366897019727 AS UHUGEINT) + CAST(1609587929392839161 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT) AS h FROM hb2),
hb4 AS (SELECT user_id, (xor(h, h >> 33) * CAST(14029467366897019727 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT) AS h FROM hb3),
hb5 AS (SELECT user_id, (xor(h, h >> 29) * CAST(1609587929392839161 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT) AS h FROM hb4),
hb AS (SELECT user_id, CAST(xor(h, h >> 32) % 50 AS INTEGER) AS bucket FROM hb5),
ranked AS (
    SELECT u.*, hb.bucket,
           row_number() OVER (PARTITION BY experiment_id, exp_group, bucket ORDER BY ctr) - 1 AS idx,
           count(ctr) OVER (PARTITION BY experiment_id, exp_group, bucket) AS m
    FROM users u JOIN hb USING (user_id)),
bm AS (
    SELECT experiment_id, exp_group, any_value(side) AS side, bucket, count(*) AS users,
           CASE WHEN sum(views) = 0 THEN NULL ELSE sum(likes) / sum(views) END AS bucket_ctr,
           max(CASE WHEN ctr IS NOT NULL AND idx = least(floor(0.9 * m), m - 1) THEN ctr END) AS ctr_quantile
    FROM ranked GROUP BY 1, 2, 4),
pooled AS (SELECT experiment_id, exp_group, sum(likes) / nullif(sum(views), 0) AS gc FROM users GROUP BY 1, 2),
known AS (SELECT *, row_number() OVER (PARTITION BY experiment_id, exp_group ORDER BY user_id) - 1 AS pos,
                 count(*) OVER (PARTITION BY experiment_id, exp_group) AS m FROM users WHERE ctr IS NOT NULL),
draws AS (SELECT DISTINCT experiment_id, exp_group, m, unnest(range(0, 10000)) AS i FROM (SELECT DISTINCT experiment_id, exp_group, m FROM known)),
hv AS (
    SELECT experiment_id, 'smoothed' AS plot, exp_group, (likes + 5 * gc) / (views + 5) AS v
    FROM users JOIN pooled USING (experiment_id, exp_group) WHERE gc IS NOT NULL
    UNION ALL SELECT d.experiment_id, 'resampled', d.exp_group, k.ctr
    FROM draws d JOIN known k ON k.experiment_id = d.experiment_id AND k.exp_group = d.exp_group
     AND k.pos = CAST(d.m * ('0x' || substr(md5('0:' || d.exp_group || ':' || d.i), 1, 8))::UBIGINT // 4294967296 AS BIGINT)
    UNION ALL SELECT experiment_id, 'quantile', exp_group, ctr_quantile FROM bm WHERE ctr_quantile IS NOT NULL),
st AS (SELECT experiment_id, plot, count(*) AS n, min(v) AS lo, max(v) AS hi,
              quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
       FROM hv GROUP BY 1, 2),
kk AS (
    SELECT *, CASE WHEN hi > lo THEN CAST(greatest(1, ceil((hi - lo) /
                  CASE WHEN q3 - q1 > 0 THEN least((hi - lo) / (log2(n) + 1), 2 * (q3 - q1) * pow(n, -1.0 / 3))
                       ELSE (hi - lo) / (log2(n) + 1) END)) AS INTEGER) ELSE 1 END AS k
    FROM st),
grid AS (
    SELECT kk.experiment_id, kk.plot, g.exp_group, kk.lo, kk.hi, kk.k, unnest(range(0, kk.k)) AS bin
    FROM kk JOIN (SELECT experiment_id, group_a AS exp_group FROM ex UNION SELECT experiment_id, group_b FROM ex) g
    USING (experiment_id)),
placed AS (
    SELECT hv.experiment_id, hv.plot, hv.exp_group,
           CASE WHEN kk.hi > kk.lo THEN least(kk.k - 1, CAST(floor((hv.v - kk.lo) * kk.k / (kk.hi - kk.lo)) AS INTEGER))
                ELSE 0 END AS bin, count(*) AS c
    FROM hv hv JOIN kk USING (experiment_id, plot) GROUP BY 1, 2, 3, 4)
SELECT grid.experiment_id, grid.plot, grid.exp_group, CAST(grid.bin AS INTEGER) AS bin,
       CASE WHEN hi > lo THEN lo + bin * ((hi - lo) / k) ELSE lo END AS lower,
       CASE WHEN hi > lo THEN lo + (bin + 1) * ((hi - lo) / k) ELSE lo END AS upper,
       CAST(coalesce(placed.c, 0) AS BIGINT) AS n_values
FROM grid LEFT JOIN placed USING (experiment_id, plot, exp_group, bin)
