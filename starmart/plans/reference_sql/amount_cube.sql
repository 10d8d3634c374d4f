-- uses the mart tables
SELECT t.nr_ano, l.ds_uf, b.ds_bnd_cartao, p.ds_mtd_pagamento, count(*) AS n_transactions,
       count(DISTINCT nullif(f.dm_usuario_sk, '-1')) AS n_users,
       CAST(coalesce(sum(CAST(f.amount_text AS DECIMAL(38, 2))), 0) AS DECIMAL(38, 2)) AS amount
FROM fact f
JOIN (SELECT sk, CASE WHEN sk = '-1' THEN 0 ELSE CAST(year(dt_data) AS INTEGER) END AS nr_ano FROM dm_tempo) t ON t.sk = f.dm_tempo_sk
JOIN dm_loc_geografica l ON l.sk = f.dm_loc_geografica_sk
JOIN dm_bnd_cartao b ON b.sk = f.dm_bnd_cartao_sk
JOIN dm_mtd_pagamento p ON p.sk = f.dm_mtd_pagamento_sk
GROUP BY CUBE (t.nr_ano, l.ds_uf, b.ds_bnd_cartao, p.ds_mtd_pagamento)
