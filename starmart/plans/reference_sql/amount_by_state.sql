-- uses the mart tables
SELECT l.ds_uf, count(*) AS n_transactions, coalesce(sum(f.vl_transacao), 0) AS amount,
       count(DISTINCT CASE WHEN f.dm_usuario_sk <> '-1' THEN f.dm_usuario_sk END) AS n_users
FROM fact f JOIN dm_loc_geografica l ON l.sk = f.dm_loc_geografica_sk
GROUP BY l.ds_uf
