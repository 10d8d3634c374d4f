WITH combined AS (
    SELECT cd_transacao, cd_usuario, dt_hr_transacao, vlr_transacao, bd_cartao, est_transacao, mtd_captura, mtd_pagamento,
           mun_usuario, uf_usuario, true AS held FROM card_transactions
    UNION ALL
    SELECT CAST(cd_transacao AS VARCHAR), CAST(cd_usuario AS VARCHAR), strftime(dt_hr_transacao, '%Y-%m-%d %H:%M:%S.%g'),
           CAST(vlr_transacao AS VARCHAR), bd_cartao, est_transacao, mtd_captura, mtd_pagamento, mun_usuario, uf_usuario, false
    FROM card_transaction_feed
    WHERE cd_usuario IS NOT NULL AND dt_hr_transacao IS NOT NULL AND vlr_transacao IS NOT NULL
), members AS (
    SELECT 'dm_bnd_cartao' AS table_name, bd_cartao AS member, held FROM combined WHERE bd_cartao NOT IN ('', '<null>')
    UNION ALL SELECT 'dm_est_transacao', upper(est_transacao), held FROM combined WHERE est_transacao <> ''
    UNION ALL SELECT 'dm_loc_geografica', mun_usuario || uf_usuario, held FROM combined WHERE mun_usuario <> '' AND uf_usuario <> ''
    UNION ALL SELECT 'dm_mtd_captura', mtd_captura, held FROM combined WHERE mtd_captura <> ''
    UNION ALL SELECT 'dm_mtd_pagamento', mtd_pagamento, held FROM combined WHERE mtd_pagamento <> ''
), spans AS (
    SELECT cd_usuario, bool_or(held) AS held,
           (min(left(dt_hr_transacao, 10)) FILTER (held), max(left(dt_hr_transacao, 10)) FILTER (held)) AS was,
           (min(left(dt_hr_transacao, 10)), max(left(dt_hr_transacao, 10))) AS now
    FROM combined WHERE cd_usuario <> '' GROUP BY cd_usuario
), versions AS (
    -- What a fact row shows of its version; blank texts and placeholders are all unknown.
    SELECT cd_usuario, cd_transacao, held,
           (left(dt_hr_transacao, 10), right(dt_hr_transacao, 12), CAST(vlr_transacao AS DOUBLE), nullif(nullif(bd_cartao, ''), '<null>'),
            upper(nullif(est_transacao, '')), nullif(mun_usuario, '') || nullif(uf_usuario, ''), nullif(mtd_captura, ''),
            nullif(mtd_pagamento, '')) AS shown,
           row_number() OVER (PARTITION BY cd_usuario, cd_transacao, pass
                ORDER BY dt_hr_transacao DESC NULLS LAST, vlr_transacao DESC NULLS LAST, bd_cartao DESC NULLS LAST,
                         est_transacao DESC NULLS LAST, mtd_captura DESC NULLS LAST, mtd_pagamento DESC NULLS LAST,
                         mun_usuario DESC NULLS LAST, uf_usuario DESC NULLS LAST) AS place, pass
    FROM combined JOIN (VALUES ('before'), ('after')) AS passes(pass) ON held OR pass = 'after'
), facts AS (
    SELECT max(shown) FILTER (pass = 'before') AS was, max(shown) FILTER (pass = 'after') AS now, bool_or(pass = 'before') AS held
    FROM versions WHERE place = 1 GROUP BY cd_usuario, cd_transacao
), changes AS (
    SELECT table_name, bool_or(held) AS held, false AS changed FROM members GROUP BY table_name, member
    UNION ALL SELECT 'dm_usuario', held, held AND was IS DISTINCT FROM now FROM spans
    UNION ALL SELECT 'ft_transacoes_usuarios', held, held AND was IS DISTINCT FROM now FROM facts
    UNION ALL SELECT 'dm_tempo', true, false FROM range(7300)
    -- Every dimension has its unknown member from the start.
    UNION ALL SELECT unnest(['dm_bnd_cartao', 'dm_est_transacao', 'dm_loc_geografica', 'dm_mtd_captura', 'dm_mtd_pagamento',
                             'dm_usuario', 'dm_tempo']), true, false
)
SELECT table_name, count(*) FILTER (held) AS n_before, count(*) FILTER (NOT held) AS n_added,
       count(*) FILTER (changed) AS n_changed, count(*) AS n_after
FROM changes GROUP BY table_name
UNION ALL
SELECT 'quarantine', 0, count(*), 0, count(*) FROM card_transaction_feed
WHERE cd_usuario IS NULL OR dt_hr_transacao IS NULL OR vlr_transacao IS NULL
