-- uses the mart tables
SELECT b.ds_bnd_cartao, count(*) AS n_transactions, count(*) FILTER (WHERE s.ds_est_transacao = 'REFUSED') AS n_refused,
       CAST(count(*) FILTER (WHERE s.ds_est_transacao = 'REFUSED') AS DOUBLE) / count(*) AS refusal_rate
FROM fact f JOIN dm_bnd_cartao b ON b.sk = f.dm_bnd_cartao_sk JOIN dm_est_transacao s ON s.sk = f.dm_est_transacao_sk
GROUP BY ALL
