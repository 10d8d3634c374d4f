-- uses the mart tables
, users AS (
    SELECT sk, left(dt_primeira_transacao, 7) AS cohort FROM dm_usuario
    WHERE sk <> '-1' AND regexp_full_match(dt_primeira_transacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), activity AS (
    SELECT DISTINCT f.dm_usuario_sk, t.ds_ano_mes
    FROM fact f JOIN dm_tempo t ON t.sk = f.dm_tempo_sk
    WHERE f.dm_tempo_sk <> '-1' AND f.dm_usuario_sk <> '-1'
)
SELECT u.cohort,
       CAST((CAST(left(a.ds_ano_mes, 4) AS INTEGER) * 12 + CAST(right(a.ds_ano_mes, 2) AS INTEGER))
          - (CAST(left(u.cohort, 4) AS INTEGER) * 12 + CAST(right(u.cohort, 2) AS INTEGER)) AS INTEGER) AS months_since,
       count(DISTINCT u.sk) AS n_users
FROM activity a JOIN users u ON u.sk = a.dm_usuario_sk
GROUP BY ALL
