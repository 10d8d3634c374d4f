-- uses the mart tables
SELECT t.ds_ano_mes, p.ds_mtd_pagamento, count(*) AS n_transactions, coalesce(sum(f.vl_transacao), 0) AS amount
FROM fact f JOIN dm_tempo t ON t.sk = f.dm_tempo_sk JOIN dm_mtd_pagamento p ON p.sk = f.dm_mtd_pagamento_sk
WHERE f.dm_tempo_sk <> '-1'
GROUP BY ALL
