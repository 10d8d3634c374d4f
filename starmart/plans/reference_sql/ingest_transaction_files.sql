SELECT cd_transacao, cd_usuario, dt_hr_transacao, vlr_transacao, bd_cartao, est_transacao, mtd_captura, mtd_pagamento, mun_usuario, uf_usuario, 'history' AS origem FROM card_transactions
UNION ALL
SELECT *, 'feed' AS origem FROM (
    SELECT CAST(cd_transacao AS VARCHAR) AS cd_transacao,
           CAST(cd_usuario AS VARCHAR) AS cd_usuario,
           strftime(dt_hr_transacao, '%Y-%m-%d %H:%M:%S.%g') AS dt_hr_transacao,
           CAST(vlr_transacao AS VARCHAR) AS vlr_transacao,
           bd_cartao, est_transacao, mtd_captura, mtd_pagamento, mun_usuario, uf_usuario
    FROM card_transaction_feed
)
