SELECT cd_transacao, cd_usuario, dt_hr_transacao, vlr_transacao, bd_cartao,
       upper(est_transacao) AS est_transacao, mtd_captura, mtd_pagamento, mun_usuario, uf_usuario
FROM card_transactions
