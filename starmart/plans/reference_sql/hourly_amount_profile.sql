-- uses the mart tables
SELECT CAST(dayofweek(t.dt_data) AS INTEGER) AS nr_dia_semana,
       TRY_CAST(regexp_extract(f.hr_transacao, '([0-9]{2}):[0-9]{2}:[0-9]{2}', 1) AS INTEGER) AS nr_hora,
       count(*) AS n_transactions, coalesce(sum(f.vl_transacao), 0) AS amount
FROM fact f JOIN dm_tempo t ON t.sk = f.dm_tempo_sk
WHERE f.dm_tempo_sk <> '-1'
GROUP BY ALL
