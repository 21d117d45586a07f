-- Users, pooled CTR and exact 0.9 quantile of user CTR per experiment, group and hash bucket.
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
    FROM ranked GROUP BY 1, 2, 4)
SELECT experiment_id, exp_group, bucket, users, bucket_ctr, ctr_quantile FROM bm
