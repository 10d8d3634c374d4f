-- uses the mart tables
, rates AS (
    UNPIVOT (SELECT dm_tempo_sk, dm_bnd_cartao_sk, dm_est_transacao_sk, dm_loc_geografica_sk,
                    dm_mtd_captura_sk, dm_mtd_pagamento_sk, dm_usuario_sk FROM fact)
    ON COLUMNS(*) INTO NAME fk_column VALUE v
)
SELECT fk_column, count(*) FILTER (WHERE v = '-1') AS n_unknown, count(*) AS n_rows,
       CAST(count(*) FILTER (WHERE v = '-1') AS DOUBLE) / count(*) AS share_unknown
FROM rates GROUP BY fk_column
