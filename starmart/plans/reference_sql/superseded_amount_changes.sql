WITH ordered AS (
    SELECT cd_usuario, cd_transacao, CAST(vlr_transacao AS DOUBLE) AS amount,
           row_number() OVER (PARTITION BY cd_usuario, cd_transacao ORDER BY dt_hr_transacao DESC NULLS LAST, vlr_transacao DESC NULLS LAST, bd_cartao DESC NULLS LAST, est_transacao DESC NULLS LAST, mtd_captura DESC NULLS LAST, mtd_pagamento DESC NULLS LAST, mun_usuario DESC NULLS LAST, uf_usuario DESC NULLS LAST) AS newest,
           count(*) OVER (PARTITION BY cd_usuario, cd_transacao) AS n
    FROM card_transactions
)
SELECT cd_usuario, cd_transacao,
       max(CASE WHEN newest = n THEN amount END) AS first_amount,
       max(CASE WHEN newest = 1 THEN amount END) AS last_amount,
       CAST(max(n) AS BIGINT) AS n_versions
FROM ordered
GROUP BY cd_usuario, cd_transacao
HAVING count(DISTINCT amount) >= 2
