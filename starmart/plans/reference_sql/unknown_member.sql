SELECT md5(bd_cartao) AS sk, bd_cartao AS ds_bnd_cartao, DATE '2025-01-20' AS dt_incl_reg, 'prod' AS usr_incl_reg
FROM (SELECT DISTINCT bd_cartao FROM card_transaction_feed WHERE bd_cartao <> '')
UNION ALL SELECT '-1', 'NÃO INFORMADO', DATE '2025-01-20' AS dt_incl_reg, 'prod' AS usr_incl_reg
