-- uses the mart tables
SELECT sk, ds_est_transacao, DATE '2025-01-20' AS dt_incl_reg, 'prod' AS usr_incl_reg FROM dm_est_transacao
