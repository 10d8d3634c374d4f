-- uses the mart tables
SELECT u.bk, u.dt_primeira_transacao, u.dt_ultima_transacao,
       count(f.dm_usuario_sk) AS n_transactions, coalesce(sum(f.vl_transacao), 0) AS amount
FROM dm_usuario u LEFT JOIN fact f ON f.dm_usuario_sk = u.sk
WHERE u.sk <> '-1'
GROUP BY ALL
