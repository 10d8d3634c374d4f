SELECT cd_transacao, cd_usuario, dt_hr_transacao, vlr_transacao,
       CASE WHEN bd_cartao = '<null>' THEN NULL ELSE bd_cartao END AS bd_cartao,
       est_transacao, mtd_captura, mtd_pagamento, mun_usuario, uf_usuario
FROM card_transactions
