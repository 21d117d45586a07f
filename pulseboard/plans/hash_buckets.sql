-- XXH64 (seed 0) bucket of every feed user's 4-byte id, modulo 50.
WITH users AS (SELECT DISTINCT user_id FROM feed_actions),
hb1 AS (SELECT DISTINCT user_id, CAST((CAST(user_id AS BIGINT) & 4294967295) AS UHUGEINT) AS k FROM users),
hb2 AS (SELECT user_id, xor(CAST(2870177450012600265 AS UHUGEINT), (k * CAST(11400714785074694791 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT)) AS h FROM hb1),
hb3 AS (SELECT user_id, ((((h << 23) % CAST(18446744073709551616 AS UHUGEINT)) | (h >> 41)) * CAST(14029467366897019727 AS UHUGEINT) + CAST(1609587929392839161 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT) AS h FROM hb2),
hb4 AS (SELECT user_id, (xor(h, h >> 33) * CAST(14029467366897019727 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT) AS h FROM hb3),
hb5 AS (SELECT user_id, (xor(h, h >> 29) * CAST(1609587929392839161 AS UHUGEINT)) % CAST(18446744073709551616 AS UHUGEINT) AS h FROM hb4),
hb AS (SELECT user_id, CAST(xor(h, h >> 32) % 50 AS INTEGER) AS bucket FROM hb5)
SELECT user_id, bucket FROM hb
