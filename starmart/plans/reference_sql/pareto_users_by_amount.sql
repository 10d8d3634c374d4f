-- uses the mart tables
, per_user AS (
    SELECT dm_usuario_sk, coalesce(sum(vl_transacao), 0) AS amount FROM fact WHERE dm_usuario_sk <> '-1' GROUP BY 1
), ranked AS (
    SELECT amount, sum(amount) OVER (ORDER BY amount DESC ROWS UNBOUNDED PRECEDING) AS running,
           row_number() OVER (ORDER BY amount DESC) AS k
    FROM per_user WHERE amount > 0
), total AS (SELECT coalesce(sum(amount), 0) AS t FROM per_user WHERE amount > 0)
SELECT (SELECT count(*) FROM per_user) AS n_users,
       CASE WHEN (SELECT t FROM total) = 0 THEN 0 ELSE (SELECT min(k) FROM ranked WHERE running >= 0.8 * (SELECT t FROM total)) END AS n_users_80,
       CASE WHEN (SELECT count(*) FROM per_user) = 0 THEN 0.0
            ELSE CAST(CASE WHEN (SELECT t FROM total) = 0 THEN 0 ELSE (SELECT min(k) FROM ranked WHERE running >= 0.8 * (SELECT t FROM total)) END AS DOUBLE)
                 / (SELECT count(*) FROM per_user) END AS share_users_80
