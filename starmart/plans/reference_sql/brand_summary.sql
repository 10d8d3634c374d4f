-- uses the mart tables
SELECT b.ds_bnd_cartao, count(*) AS n_transactions, CAST(sum(CAST(f.amount_text AS DECIMAL(38, 2))) AS DECIMAL(38, 2)) AS amount
FROM fact f JOIN dm_bnd_cartao b ON b.sk = f.dm_bnd_cartao_sk
GROUP BY b.ds_bnd_cartao
