SELECT cd_transacao, cd_usuario, dt_hr_transacao, vlr_transacao, bd_cartao, est_transacao, mtd_captura, mtd_pagamento, mun_usuario, uf_usuario
FROM (
    SELECT *, row_number() OVER (PARTITION BY cd_usuario, cd_transacao ORDER BY dt_hr_transacao DESC NULLS LAST, vlr_transacao DESC NULLS LAST, bd_cartao DESC NULLS LAST, est_transacao DESC NULLS LAST, mtd_captura DESC NULLS LAST, mtd_pagamento DESC NULLS LAST, mun_usuario DESC NULLS LAST, uf_usuario DESC NULLS LAST) AS rn
    FROM card_transactions
)
WHERE rn = 1
