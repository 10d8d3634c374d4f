-- uses the mart tables
SELECT t.ds_ano_mes, c.ds_mtd_captura, count(*) AS n_transactions,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY t.ds_ano_mes) AS share
FROM fact f JOIN dm_tempo t ON t.sk = f.dm_tempo_sk JOIN dm_mtd_captura c ON c.sk = f.dm_mtd_captura_sk
WHERE f.dm_tempo_sk <> '-1'
GROUP BY t.ds_ano_mes, c.ds_mtd_captura
