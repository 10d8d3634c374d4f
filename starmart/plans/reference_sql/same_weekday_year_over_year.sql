-- uses the mart tables
, daily AS (
    SELECT t.dt_data, t.dt_data_mds_aa, coalesce(sum(f.vl_transacao), 0) AS amount
    FROM fact f JOIN dm_tempo t ON t.sk = f.dm_tempo_sk
    WHERE f.dm_tempo_sk <> '-1'
    GROUP BY ALL
)
SELECT d.dt_data, d.dt_data_mds_aa, d.amount, coalesce(p.amount, 0) AS amount_prev
FROM daily d LEFT JOIN daily p ON p.dt_data = d.dt_data_mds_aa
