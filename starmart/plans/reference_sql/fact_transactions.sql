-- uses the mart tables
SELECT cd_transacao, dm_tempo_sk, dm_bnd_cartao_sk, dm_est_transacao_sk, dm_loc_geografica_sk, dm_mtd_captura_sk, dm_mtd_pagamento_sk, hr_transacao, vl_transacao, dm_usuario_sk FROM fact
