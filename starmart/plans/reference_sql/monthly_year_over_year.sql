-- uses the mart tables
, monthly AS (
    SELECT t.ds_ano_mes, coalesce(sum(f.vl_transacao), 0) AS amount
    FROM fact f JOIN dm_tempo t ON t.sk = f.dm_tempo_sk
    WHERE f.dm_tempo_sk <> '-1'
    GROUP BY ALL
)
SELECT m.ds_ano_mes, m.amount, coalesce(p.amount, 0) AS amount_prev,
       CASE WHEN coalesce(p.amount, 0) = 0 THEN NULL ELSE (m.amount - p.amount) / p.amount END AS growth
FROM monthly m
LEFT JOIN monthly p ON CAST(p.ds_ano_mes AS INTEGER) = CAST(m.ds_ano_mes AS INTEGER) - 100
