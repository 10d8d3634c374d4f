-- uses the mart tables
SELECT t.dt_data, s.ds_est_transacao, count(*) AS n_transactions, coalesce(sum(f.vl_transacao), 0) AS amount
FROM fact f JOIN dm_tempo t ON t.sk = f.dm_tempo_sk JOIN dm_est_transacao s ON s.sk = f.dm_est_transacao_sk
WHERE f.dm_tempo_sk <> '-1'
GROUP BY ALL
