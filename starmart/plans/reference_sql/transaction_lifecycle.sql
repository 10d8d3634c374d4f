WITH combined AS (
    SELECT cd_transacao, cd_usuario, dt_hr_transacao, vlr_transacao, bd_cartao, est_transacao, mtd_captura, mtd_pagamento, mun_usuario, uf_usuario FROM card_transactions
    UNION ALL
    SELECT CAST(cd_transacao AS VARCHAR) AS cd_transacao, CAST(cd_usuario AS VARCHAR) AS cd_usuario,
           strftime(dt_hr_transacao, '%Y-%m-%d %H:%M:%S.%g') AS dt_hr_transacao, CAST(vlr_transacao AS VARCHAR) AS vlr_transacao,
           bd_cartao, est_transacao, mtd_captura, mtd_pagamento, mun_usuario, uf_usuario
    FROM card_transaction_feed
), timed AS (
    SELECT *, upper(est_transacao) AS status,
           CASE WHEN regexp_full_match(dt_hr_transacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?')
                THEN TRY_CAST(replace(dt_hr_transacao, 'T', ' ') AS TIMESTAMP) END AS instant,
           row_number() OVER (PARTITION BY cd_usuario, cd_transacao
                ORDER BY dt_hr_transacao DESC NULLS LAST, vlr_transacao DESC NULLS LAST, bd_cartao DESC NULLS LAST,
                         est_transacao DESC NULLS LAST, mtd_captura DESC NULLS LAST, mtd_pagamento DESC NULLS LAST,
                         mun_usuario DESC NULLS LAST, uf_usuario DESC NULLS LAST) AS rn
    FROM combined
)
SELECT cd_usuario, cd_transacao, max(status) FILTER (rn = 1) AS current_status, min(instant) AS first_at,
       min(instant) FILTER (status = 'PENDING') AS pending_at,
       min(instant) FILTER (status = 'WAITING_PAYMENT') AS waiting_payment_at,
       min(instant) FILTER (status = 'PAID') AS paid_at,
       min(instant) FILTER (status = 'REFUSED') AS refused_at,
       min(instant) FILTER (status = 'REFUNDED') AS refunded_at,
       min(instant) FILTER (status = 'CHARGEBACK') AS chargeback_at
FROM timed GROUP BY cd_usuario, cd_transacao
