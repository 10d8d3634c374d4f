WITH dm_bnd_cartao AS (
    SELECT md5(bd_cartao) AS sk, bd_cartao AS ds_bnd_cartao
    FROM (SELECT DISTINCT bd_cartao FROM card_transactions WHERE bd_cartao <> '' AND bd_cartao <> '<null>')
    UNION ALL SELECT '-1', 'NÃO INFORMADO'
), dm_est_transacao AS (
    SELECT md5(s) AS sk, s AS ds_est_transacao
    FROM (SELECT DISTINCT upper(est_transacao) AS s FROM card_transactions WHERE est_transacao <> '')
    UNION ALL SELECT '-1', 'NÃO INFORMADO'
), dm_loc_geografica AS (
    SELECT md5(mun_usuario || uf_usuario) AS sk, mun_usuario AS ds_municipio, uf_usuario AS ds_uf
    FROM (SELECT DISTINCT mun_usuario, uf_usuario FROM card_transactions WHERE mun_usuario <> '' AND uf_usuario <> '')
    UNION ALL SELECT '-1', 'NÃO INFORMADO', 'NÃO INFORMADO'
), dm_mtd_captura AS (
    SELECT md5(mtd_captura) AS sk, mtd_captura AS ds_mtd_captura
    FROM (SELECT DISTINCT mtd_captura FROM card_transactions WHERE mtd_captura <> '')
    UNION ALL SELECT '-1', 'NÃO INFORMADO'
), dm_mtd_pagamento AS (
    SELECT md5(c) AS sk, CASE WHEN c = 'credit_card' THEN 'Cartão Crédito' ELSE 'Cartão Débito' END AS ds_mtd_pagamento
    FROM (SELECT DISTINCT mtd_pagamento AS c FROM card_transactions WHERE mtd_pagamento <> '')
    UNION ALL SELECT '-1', 'NÃO INFORMADO'
), dm_usuario AS (
    SELECT md5(cd_usuario) AS sk, cd_usuario AS bk,
           max(left(dt_hr_transacao, 10)) AS dt_ultima_transacao,
           min(left(dt_hr_transacao, 10)) AS dt_primeira_transacao
    FROM card_transactions WHERE cd_usuario <> '' GROUP BY cd_usuario
    UNION ALL SELECT '-1', '-1', '1900-01-01', '1900-01-01'
), calendar_days AS (
    SELECT CAST(DATE '2010-01-01' + CAST(i AS INTEGER) AS DATE) AS d FROM range(7300) AS r(i)
), calendar_steps AS (
    SELECT d, CAST(d - INTERVAL 12 MONTH AS DATE) AS a, CAST(d + INTERVAL 12 MONTH AS DATE) AS b,
           (month(d) = 12 AND day(d) IN (24, 25, 31)) OR (month(d) = 1 AND day(d) = 1) AS fixed_day
    FROM calendar_days
), dm_tempo AS (
    SELECT strftime(d, '%Y%m%d') AS sk, d AS dt_data, strftime(d, '%Y%m') AS ds_ano_mes,
           dayofweek(d) IN (0, 6) AS fl_fim_semana,
           CASE WHEN fixed_day THEN a
                ELSE CAST(a + CAST(CASE WHEN (dayofweek(d) - dayofweek(a) + 7) % 7 = 0 THEN 7
                                        ELSE (dayofweek(d) - dayofweek(a) + 7) % 7 END AS INTEGER) AS DATE)
           END AS dt_data_mds_aa
    FROM calendar_steps
    UNION ALL SELECT '-1', DATE '1900-01-01', '-1', false, DATE '1900-01-01'
), kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cd_usuario, cd_transacao
            ORDER BY dt_hr_transacao DESC NULLS FIRST, vlr_transacao DESC NULLS LAST, bd_cartao DESC NULLS LAST,
                     est_transacao DESC NULLS LAST, mtd_captura DESC NULLS LAST, mtd_pagamento DESC NULLS LAST,
                     mun_usuario DESC NULLS LAST, uf_usuario DESC NULLS LAST) AS rn
        FROM card_transactions
    ) WHERE rn = 1
), fact AS (
    SELECT k.cd_transacao,
           coalesce(tm.sk, '-1') AS dm_tempo_sk,
           coalesce(b.sk, '-1') AS dm_bnd_cartao_sk,
           coalesce(s.sk, '-1') AS dm_est_transacao_sk,
           coalesce(l.sk, '-1') AS dm_loc_geografica_sk,
           coalesce(c.sk, '-1') AS dm_mtd_captura_sk,
           coalesce(p.sk, '-1') AS dm_mtd_pagamento_sk,
           right(k.dt_hr_transacao, 12) AS hr_transacao,
           CAST(k.vlr_transacao AS DOUBLE) AS vl_transacao,
           coalesce(u.sk, '-1') AS dm_usuario_sk,
           k.vlr_transacao AS amount_text
    FROM kept k
    LEFT JOIN dm_tempo tm ON tm.sk = regexp_replace(left(k.dt_hr_transacao, 10), '[^0-9]', '', 'g')
    LEFT JOIN dm_bnd_cartao b ON b.sk = md5(k.bd_cartao)
    LEFT JOIN dm_est_transacao s ON s.sk = md5(k.est_transacao)
    LEFT JOIN dm_loc_geografica l ON l.sk = md5(k.mun_usuario || k.uf_usuario)
    LEFT JOIN dm_mtd_captura c ON c.sk = md5(k.mtd_captura)
    LEFT JOIN dm_mtd_pagamento p ON p.sk = md5(k.mtd_pagamento)
    LEFT JOIN dm_usuario u ON u.sk = md5(k.cd_usuario)
)
SELECT cd_transacao, dm_tempo_sk, dm_bnd_cartao_sk, dm_est_transacao_sk, dm_loc_geografica_sk, dm_mtd_captura_sk, dm_mtd_pagamento_sk, hr_transacao, vl_transacao, dm_usuario_sk FROM fact
