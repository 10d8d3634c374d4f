SELECT cd_transacao, cd_usuario, dt_hr_transacao, vlr_transacao, bd_cartao, est_transacao, mtd_captura, mtd_pagamento, mun_usuario, uf_usuario, count(*) AS n_copies
FROM card_transactions
GROUP BY ALL
HAVING count(*) > 1
