-- Typed feed rows of every well-formed export line, keyed by dump and line.
WITH l AS (
    SELECT dump_id, line_no,
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS s
    FROM feed_dumps),
f AS (
    SELECT dump_id, line_no, string_split(s, chr(9)) AS f
    FROM l WHERE s <> '' AND s <> 'user_id' || chr(9) || 'post_id' || chr(9) || 'action' || chr(9) || 'time' || chr(9) || 'gender' || chr(9) || 'age' || chr(9) || 'country' || chr(9) || 'city' || chr(9) || 'os' || chr(9) || 'source' || chr(9) || 'exp_group'),
p AS (
    SELECT *, CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS t
    FROM f WHERE len(f) = 11)
SELECT dump_id, line_no, CAST(f[1] AS BIGINT) AS user_id, CASE WHEN f[2] = '\N' THEN NULL ELSE TRY_CAST(f[2] AS BIGINT) END AS post_id, CASE WHEN f[3] = '\N' THEN NULL ELSE f[3] END AS action,
       t AS time, CASE WHEN f[5] = '\N' THEN NULL ELSE TRY_CAST(f[5] AS INTEGER) END AS gender, CASE WHEN f[6] = '\N' THEN NULL ELSE TRY_CAST(f[6] AS INTEGER) END AS age, CASE WHEN f[7] = '\N' THEN NULL ELSE f[7] END AS country,
       CASE WHEN f[8] = '\N' THEN NULL ELSE f[8] END AS city, CASE WHEN f[9] = '\N' THEN NULL ELSE f[9] END AS os, CASE WHEN f[10] = '\N' THEN NULL ELSE f[10] END AS source, CASE WHEN f[11] = '\N' THEN NULL ELSE TRY_CAST(f[11] AS INTEGER) END AS exp_group
FROM p
WHERE regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND t IS NOT NULL AND strftime(t, '%Y-%m-%d %H:%M:%S') = f[4]
  AND (f[2] = '\N' OR (regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)) AND (f[5] = '\N' OR (regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL)) AND (f[6] = '\N' OR (regexp_full_match(f[6], '-?[0-9]+') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL)) AND (f[11] = '\N' OR (regexp_full_match(f[11], '-?[0-9]+') AND TRY_CAST(f[11] AS INTEGER) IS NOT NULL))
