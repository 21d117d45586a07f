-- First day, last day, first source and active days per feed user.
SELECT user_id,
       CAST(min(time) AS DATE) AS cohort_date,
       CAST(max(time) AS DATE) AS last_date,
       coalesce((min(struct_pack(t := time, s := source)) FILTER (WHERE source IS NOT NULL)).s, 'unknown') AS source,
       CAST(count(DISTINCT CAST(time AS DATE)) AS INTEGER) AS active_days
FROM feed_actions
GROUP BY user_id
