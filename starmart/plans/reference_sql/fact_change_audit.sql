WITH combined AS (
    SELECT cd_transacao, cd_usuario, dt_hr_transacao, vlr_transacao, bd_cartao, est_transacao, mtd_captura, mtd_pagamento, mun_usuario, uf_usuario, -1 AS nr_lote FROM card_transactions
    UNION ALL
    SELECT CAST(cd_transacao AS VARCHAR) AS cd_transacao, CAST(cd_usuario AS VARCHAR) AS cd_usuario,
           strftime(dt_hr_transacao, '%Y-%m-%d %H:%M:%S.%g') AS dt_hr_transacao, CAST(vlr_transacao AS VARCHAR) AS vlr_transacao,
           bd_cartao, est_transacao, mtd_captura, mtd_pagamento, mun_usuario, uf_usuario, nr_lote
    FROM card_transaction_feed
), lot_pairs AS (
    SELECT nr_lote AS lot, cd_usuario, cd_transacao, count(*) AS n FROM combined WHERE nr_lote >= 0 GROUP BY ALL
), versions AS (
    SELECT p.lot, p.n, c.*,
           row_number() OVER (PARTITION BY p.lot, p.cd_usuario, p.cd_transacao
                ORDER BY dt_hr_transacao DESC NULLS LAST, vlr_transacao DESC NULLS LAST, bd_cartao DESC NULLS LAST,
                         est_transacao DESC NULLS LAST, mtd_captura DESC NULLS LAST, mtd_pagamento DESC NULLS LAST,
                         mun_usuario DESC NULLS LAST, uf_usuario DESC NULLS LAST) AS rn_now,
           row_number() OVER (PARTITION BY p.lot, p.cd_usuario, p.cd_transacao
                ORDER BY c.nr_lote = p.lot, dt_hr_transacao DESC NULLS LAST, vlr_transacao DESC NULLS LAST, bd_cartao DESC NULLS LAST,
                         est_transacao DESC NULLS LAST, mtd_captura DESC NULLS LAST, mtd_pagamento DESC NULLS LAST,
                         mun_usuario DESC NULLS LAST, uf_usuario DESC NULLS LAST) AS rn_before
    FROM lot_pairs p JOIN combined c
      ON c.cd_usuario IS NOT DISTINCT FROM p.cd_usuario AND c.cd_transacao IS NOT DISTINCT FROM p.cd_transacao AND c.nr_lote <= p.lot
), rows_as_text AS (
    SELECT lot, n, cd_usuario, cd_transacao, rn_now, rn_before, nr_lote,
           [dt_hr_transacao, vlr_transacao, bd_cartao, est_transacao, mtd_captura, mtd_pagamento, mun_usuario, uf_usuario] AS version
    FROM versions
), pairs AS (
    SELECT lot, any_value(n) AS n,
           bool_or(nr_lote < lot) AS held,
           any_value(version) FILTER (rn_now = 1) IS DISTINCT FROM any_value(version) FILTER (rn_before = 1) AS differs
    FROM rows_as_text GROUP BY lot, cd_usuario, cd_transacao
), lots AS (
    SELECT lot, sum(n) AS n_rows, count(*) FILTER (NOT held) AS n_added, count(*) FILTER (held AND differs) AS n_replaced,
           count(*) FILTER (held AND NOT differs) AS n_unchanged
    FROM pairs GROUP BY lot
)
SELECT lot AS nr_lote, CAST(n_rows AS BIGINT) AS n_rows, n_added, n_replaced, n_unchanged,
       CAST((SELECT count(*) FROM (SELECT DISTINCT cd_usuario, cd_transacao FROM card_transactions))
            + sum(n_added) OVER (ORDER BY lot) AS BIGINT) AS n_fact_rows
FROM lots
