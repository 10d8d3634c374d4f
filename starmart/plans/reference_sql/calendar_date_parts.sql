WITH event_dates AS (
    SELECT DISTINCT CAST(left(dt_hr_transacao, 10) AS DATE) AS d
    FROM card_transactions
    WHERE regexp_full_match(left(dt_hr_transacao, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(left(dt_hr_transacao, 10) AS DATE) IS NOT NULL
)
SELECT d AS dt_data,
       strftime(d, '%Y%m%d') AS sk,
       strftime(d, '%Y%m') AS ds_ano_mes,
       CAST(year(d) AS INTEGER) AS nr_ano,
       CAST(month(d) AS INTEGER) AS nr_mes,
       CAST(day(d) AS INTEGER) AS nr_dia,
       CAST(weekofyear(d) AS INTEGER) AS nr_semana
FROM event_dates
