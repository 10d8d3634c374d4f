WITH combined AS (
    SELECT cd_transacao, cd_usuario, dt_hr_transacao, vlr_transacao, bd_cartao, est_transacao, mtd_captura, mtd_pagamento, mun_usuario, uf_usuario, true AS held FROM card_transactions
    UNION ALL
    SELECT CAST(cd_transacao AS VARCHAR) AS cd_transacao, CAST(cd_usuario AS VARCHAR) AS cd_usuario,
           strftime(dt_hr_transacao, '%Y-%m-%d %H:%M:%S.%g') AS dt_hr_transacao, CAST(vlr_transacao AS VARCHAR) AS vlr_transacao,
           bd_cartao, est_transacao, mtd_captura, mtd_pagamento, mun_usuario, uf_usuario, false
    FROM card_transaction_feed
), after_rows AS (
    SELECT *, bool_or(held) OVER (PARTITION BY cd_usuario, cd_transacao) AS known
    FROM combined
    QUALIFY row_number() OVER (PARTITION BY cd_usuario, cd_transacao
                ORDER BY dt_hr_transacao DESC NULLS LAST, vlr_transacao DESC NULLS LAST, bd_cartao DESC NULLS LAST,
                         est_transacao DESC NULLS LAST, mtd_captura DESC NULLS LAST, mtd_pagamento DESC NULLS LAST,
                         mun_usuario DESC NULLS LAST, uf_usuario DESC NULLS LAST) = 1
), before_rows AS (
    SELECT * FROM combined WHERE held
    QUALIFY row_number() OVER (PARTITION BY cd_usuario, cd_transacao
                ORDER BY dt_hr_transacao DESC NULLS LAST, vlr_transacao DESC NULLS LAST, bd_cartao DESC NULLS LAST,
                         est_transacao DESC NULLS LAST, mtd_captura DESC NULLS LAST, mtd_pagamento DESC NULLS LAST,
                         mun_usuario DESC NULLS LAST, uf_usuario DESC NULLS LAST) = 1
), days AS (
    SELECT strftime(d, '%Y%m%d') AS sk, strftime(d, '%Y%m') AS month
    FROM (SELECT DATE '2010-01-01' + CAST(i AS INTEGER) AS d FROM range(7300) AS r(i))
), sides AS (
    SELECT 'before' AS side, regexp_replace(left(dt_hr_transacao, 10), '[^0-9]', '', 'g') AS sk, vlr_transacao, true AS known FROM before_rows
    UNION ALL
    SELECT 'after', regexp_replace(left(dt_hr_transacao, 10), '[^0-9]', '', 'g'), vlr_transacao, known FROM after_rows
), amounts AS (
    SELECT coalesce(month, '-1') AS month, side, known, coalesce(CAST(vlr_transacao AS DECIMAL(38, 2)), 0) AS amount
    FROM sides LEFT JOIN days USING (sk)
), months AS (
    SELECT month, count(*) FILTER (side = 'before') AS n_before, count(*) FILTER (side = 'after') AS n_after,
           coalesce(sum(amount) FILTER (side = 'before'), 0) AS a_before, coalesce(sum(amount) FILTER (side = 'after'), 0) AS a_after,
           coalesce(sum(amount) FILTER (side = 'after' AND NOT known), 0) AS a_new
    FROM amounts GROUP BY month
)
SELECT month AS ds_ano_mes, n_before, n_after, a_before AS amount_before, a_after AS amount_after, a_new AS amount_new,
       a_after - a_before - a_new AS amount_revised
FROM months
