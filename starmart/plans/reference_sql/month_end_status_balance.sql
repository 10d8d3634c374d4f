WITH combined AS (
    SELECT cd_transacao, cd_usuario, dt_hr_transacao, vlr_transacao, bd_cartao, est_transacao, mtd_captura, mtd_pagamento, mun_usuario, uf_usuario FROM card_transactions
    UNION ALL
    SELECT CAST(cd_transacao AS VARCHAR) AS cd_transacao, CAST(cd_usuario AS VARCHAR) AS cd_usuario,
           strftime(dt_hr_transacao, '%Y-%m-%d %H:%M:%S.%g') AS dt_hr_transacao, CAST(vlr_transacao AS VARCHAR) AS vlr_transacao,
           bd_cartao, est_transacao, mtd_captura, mtd_pagamento, mun_usuario, uf_usuario
    FROM card_transaction_feed
), dated AS (
    SELECT *, date_trunc('month', day) AS month
    FROM (SELECT *, CASE WHEN regexp_matches(dt_hr_transacao, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         THEN TRY_CAST(dt_hr_transacao[:10] AS DATE) END AS day FROM combined)
    WHERE day BETWEEN DATE '2010-01-01' AND DATE '2029-12-26'
), months AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month_end FROM dated
), monthly AS (
    -- The best version of each month is enough to find the best so far.
    SELECT * FROM dated
    QUALIFY row_number() OVER (PARTITION BY cd_usuario, cd_transacao, month
                ORDER BY dt_hr_transacao DESC NULLS LAST, vlr_transacao DESC NULLS LAST, bd_cartao DESC NULLS LAST,
                         est_transacao DESC NULLS LAST, mtd_captura DESC NULLS LAST, mtd_pagamento DESC NULLS LAST,
                         mun_usuario DESC NULLS LAST, uf_usuario DESC NULLS LAST) = 1
), standing AS (
    SELECT month_end, est_transacao, vlr_transacao FROM months JOIN monthly ON month <= month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, cd_usuario, cd_transacao ORDER BY dt_hr_transacao DESC) = 1
)
SELECT strftime(month_end, '%Y%m') AS ds_ano_mes, coalesce(upper(nullif(est_transacao, '')), 'NÃO INFORMADO') AS ds_est_transacao,
       count(*) AS n_transactions, CAST(sum(coalesce(CAST(vlr_transacao AS DECIMAL(38, 2)), 0)) AS DECIMAL(38, 2)) AS amount
FROM standing GROUP BY ALL
