-- uses the mart tables
, feed_members AS (
    SELECT 'dm_bnd_cartao' AS dimension, md5(bd_cartao) AS sk, dt_recebimento, nr_lote
    FROM card_transaction_feed WHERE bd_cartao <> '' AND bd_cartao <> '<null>'
    UNION ALL
    SELECT 'dm_est_transacao', md5(upper(est_transacao)), dt_recebimento, nr_lote
    FROM card_transaction_feed WHERE est_transacao <> ''
    UNION ALL
    SELECT 'dm_loc_geografica', md5(mun_usuario || uf_usuario), dt_recebimento, nr_lote
    FROM card_transaction_feed WHERE mun_usuario <> '' AND uf_usuario <> ''
    UNION ALL
    SELECT 'dm_mtd_captura', md5(mtd_captura), dt_recebimento, nr_lote
    FROM card_transaction_feed WHERE mtd_captura <> ''
    UNION ALL
    SELECT 'dm_mtd_pagamento', md5(mtd_pagamento), dt_recebimento, nr_lote
    FROM card_transaction_feed WHERE mtd_pagamento <> ''
), stored_members AS (
    SELECT 'dm_bnd_cartao' AS dimension, sk FROM dm_bnd_cartao
    UNION ALL SELECT 'dm_est_transacao', sk FROM dm_est_transacao
    UNION ALL SELECT 'dm_loc_geografica', sk FROM dm_loc_geografica
    UNION ALL SELECT 'dm_mtd_captura', sk FROM dm_mtd_captura
    UNION ALL SELECT 'dm_mtd_pagamento', sk FROM dm_mtd_pagamento
), first_seen AS (
    SELECT dimension, sk, nr_lote FROM (
        SELECT *, row_number() OVER (PARTITION BY dimension, sk ORDER BY dt_recebimento, nr_lote) AS rn
        FROM feed_members
    ) WHERE rn = 1
)
SELECT f.dimension, f.nr_lote, count(*) AS n_new_members
FROM first_seen f
WHERE NOT EXISTS (SELECT 1 FROM stored_members s WHERE s.dimension = f.dimension AND s.sk = f.sk)
GROUP BY ALL
