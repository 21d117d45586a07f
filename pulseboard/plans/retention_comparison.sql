-- Day-k retention of users from ads and from organic channels; the normal tail is integrated by Simpson's rule.
WITH ud AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS d FROM feed_actions),
     c AS (
         SELECT user_id, CAST(min(time) AS DATE) AS cohort_date,
                (min(struct_pack(t := time, s := source)) FILTER (WHERE source IS NOT NULL)).s AS source
         FROM feed_actions GROUP BY user_id),
     k AS (SELECT c.*, unnest(generate_series(0, datediff('day', cohort_date, (SELECT max(d) FROM ud)))) AS k
           FROM c WHERE source IN ('ads', 'organic')),
     t AS (
         SELECT k.k, count(*) FILTER (WHERE source = 'ads') AS ads_users,
                count(ud.d) FILTER (WHERE source = 'ads') AS ads_active,
                count(*) FILTER (WHERE source = 'organic') AS organic_users,
                count(ud.d) FILTER (WHERE source = 'organic') AS organic_active
         FROM k LEFT JOIN ud ON ud.user_id = k.user_id AND ud.d = k.cohort_date + CAST(k.k AS INTEGER)
         GROUP BY 1),
     r AS (
         SELECT *, CASE WHEN ads_users > 0 THEN ads_active / ads_users END AS ads_retention,
                CASE WHEN organic_users > 0 THEN organic_active / organic_users END AS organic_retention,
                (ads_active + organic_active) / nullif(ads_users + organic_users, 0) AS share
         FROM t),
     z AS (
         SELECT *, CASE WHEN ads_users > 0 AND organic_users > 0 AND share > 0 AND share < 1
                        THEN abs(ads_retention - organic_retention) / sqrt(share * (1 - share) * (1 / ads_users + 1 / organic_users)) END AS z
         FROM r),
     steps AS (SELECT unnest(range(0, 2001)) AS i),
     tail AS (
         SELECT k, sum(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                       * exp(-pow(z * i / 2000, 2) / 2) / sqrt(2 * pi()) * z / 2000 / 3) AS area
         FROM z, steps WHERE z IS NOT NULL GROUP BY 1)
SELECT CAST(k AS INTEGER) AS day_offset, ads_users, ads_active, organic_users, organic_active, ads_retention,
       organic_retention, ads_retention - organic_retention AS difference, 1 - 2 * area AS p_value
FROM z LEFT JOIN tail USING (k)
