-- uses the mart tables
SELECT cd_transacao, dm_usuario_sk, count(*) AS n_rows FROM fact GROUP BY ALL HAVING count(*) > 1
