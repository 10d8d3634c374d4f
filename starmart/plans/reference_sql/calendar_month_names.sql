WITH event_dates AS (
    SELECT DISTINCT CAST(left(dt_hr_transacao, 10) AS DATE) AS d
    FROM card_transactions
    WHERE regexp_full_match(left(dt_hr_transacao, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(left(dt_hr_transacao, 10) AS DATE) IS NOT NULL
)
SELECT d AS dt_data,
       CASE month(d) WHEN 1 THEN 'Janeiro' WHEN 2 THEN 'Fevereiro' WHEN 3 THEN 'Março' WHEN 4 THEN 'Abril'
            WHEN 5 THEN 'Maio' WHEN 6 THEN 'Junho' WHEN 7 THEN 'Julho' WHEN 8 THEN 'Agosto'
            WHEN 9 THEN 'Setembro' WHEN 10 THEN 'Outubro' WHEN 11 THEN 'Novembro' WHEN 12 THEN 'Dezembro' END AS ds_mes,
       CASE month(d) WHEN 1 THEN 'Jan' WHEN 2 THEN 'Fev' WHEN 3 THEN 'Mar' WHEN 4 THEN 'Abr'
            WHEN 5 THEN 'Mai' WHEN 6 THEN 'Jun' WHEN 7 THEN 'Jul' WHEN 8 THEN 'Ago'
            WHEN 9 THEN 'Set' WHEN 10 THEN 'Out' WHEN 11 THEN 'Nov' WHEN 12 THEN 'Dez' END AS ds_mes_abreviado
FROM event_dates
