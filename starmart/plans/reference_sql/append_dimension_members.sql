WITH feed_text AS (
    SELECT CAST(cd_transacao AS VARCHAR) AS cd_transacao,
           CAST(cd_usuario AS VARCHAR) AS cd_usuario,
           strftime(dt_hr_transacao, '%Y-%m-%d %H:%M:%S.%g') AS dt_hr_transacao,
           CAST(vlr_transacao AS VARCHAR) AS vlr_transacao,
           bd_cartao, est_transacao, mtd_captura, mtd_pagamento, mun_usuario, uf_usuario
    FROM card_transaction_feed
)
SELECT 'dm_bnd_cartao' AS dimension, sk, min(d) AS dt_incl_reg FROM (
    SELECT md5(bd_cartao) AS sk, DATE '2025-01-01' AS d FROM card_transactions WHERE bd_cartao <> '' AND bd_cartao <> '<null>'
    UNION ALL SELECT '-1', DATE '2025-01-01'
    UNION ALL SELECT md5(bd_cartao), DATE '2025-01-20' FROM feed_text WHERE bd_cartao <> '' AND bd_cartao <> '<null>'
) GROUP BY sk
UNION ALL
SELECT 'dm_est_transacao' AS dimension, sk, min(d) AS dt_incl_reg FROM (
    SELECT md5(upper(est_transacao)) AS sk, DATE '2025-01-01' AS d FROM card_transactions WHERE est_transacao <> ''
    UNION ALL SELECT '-1', DATE '2025-01-01'
    UNION ALL SELECT md5(upper(est_transacao)), DATE '2025-01-20' FROM feed_text WHERE est_transacao <> ''
) GROUP BY sk
UNION ALL
SELECT 'dm_loc_geografica' AS dimension, sk, min(d) AS dt_incl_reg FROM (
    SELECT md5(mun_usuario || uf_usuario) AS sk, DATE '2025-01-01' AS d FROM card_transactions WHERE mun_usuario <> '' AND uf_usuario <> ''
    UNION ALL SELECT '-1', DATE '2025-01-01'
    UNION ALL SELECT md5(mun_usuario || uf_usuario), DATE '2025-01-20' FROM feed_text WHERE mun_usuario <> '' AND uf_usuario <> ''
) GROUP BY sk
UNION ALL
SELECT 'dm_mtd_captura' AS dimension, sk, min(d) AS dt_incl_reg FROM (
    SELECT md5(mtd_captura) AS sk, DATE '2025-01-01' AS d FROM card_transactions WHERE mtd_captura <> ''
    UNION ALL SELECT '-1', DATE '2025-01-01'
    UNION ALL SELECT md5(mtd_captura), DATE '2025-01-20' FROM feed_text WHERE mtd_captura <> ''
) GROUP BY sk
UNION ALL
SELECT 'dm_mtd_pagamento' AS dimension, sk, min(d) AS dt_incl_reg FROM (
    SELECT md5(mtd_pagamento) AS sk, DATE '2025-01-01' AS d FROM card_transactions WHERE mtd_pagamento <> ''
    UNION ALL SELECT '-1', DATE '2025-01-01'
    UNION ALL SELECT md5(mtd_pagamento), DATE '2025-01-20' FROM feed_text WHERE mtd_pagamento <> ''
) GROUP BY sk
