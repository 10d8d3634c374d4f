-- uses the mart tables
SELECT b.ds_bnd_cartao, count(*) AS n_transactions, count(*) FILTER (WHERE t.fl_fim_semana) AS n_weekend,
       CAST(count(*) FILTER (WHERE t.fl_fim_semana) AS DOUBLE) / count(*) AS share
FROM fact f JOIN dm_tempo t ON t.sk = f.dm_tempo_sk JOIN dm_bnd_cartao b ON b.sk = f.dm_bnd_cartao_sk
WHERE f.dm_tempo_sk <> '-1'
GROUP BY ALL
