-- uses the mart tables
SELECT sk, bk, dt_ultima_transacao, dt_primeira_transacao, DATE '2025-01-20' AS dt_incl_reg, 'prod' AS usr_incl_reg FROM dm_usuario
