WITH event_dates AS (
    SELECT DISTINCT CAST(left(dt_hr_transacao, 10) AS DATE) AS d
    FROM card_transactions
    WHERE regexp_full_match(left(dt_hr_transacao, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(left(dt_hr_transacao, 10) AS DATE) IS NOT NULL
)
SELECT d AS dt_data,
       'Q' || CAST(quarter(d) AS VARCHAR) AS ds_trimestre,
       CASE WHEN month(d) <= 6 THEN 'S1' ELSE 'S2' END AS ds_semestre
FROM event_dates
