-- uses the mart tables
SELECT b.ds_bnd_cartao, list_sort(list(f.vl_transacao)) AS amounts
FROM fact f JOIN dm_bnd_cartao b ON b.sk = f.dm_bnd_cartao_sk
WHERE f.vl_transacao IS NOT NULL
GROUP BY ALL
