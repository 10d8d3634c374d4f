SELECT cd_transacao, cd_usuario, dt_hr_transacao, vlr_transacao, bd_cartao, est_transacao, mtd_captura, mtd_pagamento, mun_usuario, uf_usuario, DATE '2025-01-20' AS dt_incl_reg, 'prod' AS usr_incl_reg
FROM card_transactions
