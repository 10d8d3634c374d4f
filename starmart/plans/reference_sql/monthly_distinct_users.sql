-- uses the mart tables
SELECT t.ds_ano_mes, count(DISTINCT f.dm_usuario_sk) AS n_users, count(*) AS n_transactions
FROM fact f JOIN dm_tempo t ON t.sk = f.dm_tempo_sk
WHERE f.dm_tempo_sk <> '-1' AND f.dm_usuario_sk <> '-1'
GROUP BY ALL
