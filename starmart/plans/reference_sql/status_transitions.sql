WITH ordered AS (
    SELECT cd_usuario, cd_transacao, upper(est_transacao) AS status,
           row_number() OVER (PARTITION BY cd_usuario, cd_transacao ORDER BY dt_hr_transacao DESC NULLS LAST, vlr_transacao DESC NULLS LAST, bd_cartao DESC NULLS LAST, est_transacao DESC NULLS LAST, mtd_captura DESC NULLS LAST, mtd_pagamento DESC NULLS LAST, mun_usuario DESC NULLS LAST, uf_usuario DESC NULLS LAST) AS newest,
           count(*) OVER (PARTITION BY cd_usuario, cd_transacao) AS n
    FROM card_transactions
), pairs AS (
    SELECT max(CASE WHEN newest = n THEN status END) AS first_status,
           max(CASE WHEN newest = 1 THEN status END) AS last_status
    FROM ordered
    WHERE n >= 2
    GROUP BY cd_usuario, cd_transacao
)
SELECT first_status, last_status, count(*) AS n_groups
FROM pairs
GROUP BY first_status, last_status
