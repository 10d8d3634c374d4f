-- uses the mart tables
SELECT 'dm_tempo_sk' AS fk_column, count(*) FILTER (WHERE dm_tempo_sk NOT IN (SELECT sk FROM dm_tempo)) AS n_orphans FROM fact
UNION ALL SELECT 'dm_bnd_cartao_sk', count(*) FILTER (WHERE dm_bnd_cartao_sk NOT IN (SELECT sk FROM dm_bnd_cartao)) FROM fact
UNION ALL SELECT 'dm_est_transacao_sk', count(*) FILTER (WHERE dm_est_transacao_sk NOT IN (SELECT sk FROM dm_est_transacao)) FROM fact
UNION ALL SELECT 'dm_loc_geografica_sk', count(*) FILTER (WHERE dm_loc_geografica_sk NOT IN (SELECT sk FROM dm_loc_geografica)) FROM fact
UNION ALL SELECT 'dm_mtd_captura_sk', count(*) FILTER (WHERE dm_mtd_captura_sk NOT IN (SELECT sk FROM dm_mtd_captura)) FROM fact
UNION ALL SELECT 'dm_mtd_pagamento_sk', count(*) FILTER (WHERE dm_mtd_pagamento_sk NOT IN (SELECT sk FROM dm_mtd_pagamento)) FROM fact
UNION ALL SELECT 'dm_usuario_sk', count(*) FILTER (WHERE dm_usuario_sk NOT IN (SELECT sk FROM dm_usuario)) FROM fact
