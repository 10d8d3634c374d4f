WITH repaired AS (
    SELECT * EXCLUDE (cd_usuario), cd_usuario AS written, nullif(regexp_replace(cd_usuario, '^[ 0]+| +$', '', 'g'), '') AS named
    FROM card_transactions
), owners AS (
    SELECT cd_transacao, min(named) AS owner FROM repaired
    WHERE cd_transacao IS NOT NULL GROUP BY cd_transacao HAVING count(DISTINCT named) = 1
), whole AS (
    SELECT repaired.*, coalesce(named, owner) AS cd_usuario FROM repaired LEFT JOIN owners USING (cd_transacao)
), merged AS (
    SELECT cd_usuario, cd_transacao, count(DISTINCT coalesce('=' || written, 'none')) AS n_merged FROM whole GROUP BY ALL
), latest AS (
    SELECT * FROM whole
    QUALIFY row_number() OVER (PARTITION BY cd_usuario, cd_transacao
                ORDER BY dt_hr_transacao DESC NULLS LAST, vlr_transacao DESC NULLS LAST, bd_cartao DESC NULLS LAST,
                         est_transacao DESC NULLS LAST, mtd_captura DESC NULLS LAST, mtd_pagamento DESC NULLS LAST,
                         mun_usuario DESC NULLS LAST, uf_usuario DESC NULLS LAST) = 1
)
SELECT l.cd_transacao, l.cd_usuario, dt_hr_transacao, vlr_transacao, bd_cartao, est_transacao, mtd_captura, mtd_pagamento,
       mun_usuario, uf_usuario, n_merged
FROM latest l JOIN merged m
  ON l.cd_usuario IS NOT DISTINCT FROM m.cd_usuario AND l.cd_transacao IS NOT DISTINCT FROM m.cd_transacao
