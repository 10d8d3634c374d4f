-- uses the mart tables
SELECT sk, ds_municipio, ds_uf, DATE '2025-01-20' AS dt_incl_reg, 'prod' AS usr_incl_reg FROM dm_loc_geografica
