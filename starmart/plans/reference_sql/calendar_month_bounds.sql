WITH event_dates AS (
    SELECT DISTINCT CAST(left(dt_hr_transacao, 10) AS DATE) AS d
    FROM card_transactions
    WHERE regexp_full_match(left(dt_hr_transacao, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(left(dt_hr_transacao, 10) AS DATE) IS NOT NULL
)
SELECT d AS dt_data,
       CAST(date_trunc('month', d) AS DATE) AS dt_prim_dia_mes,
       CAST(last_day(d) AS DATE) AS dt_ult_dia_mes
FROM event_dates
