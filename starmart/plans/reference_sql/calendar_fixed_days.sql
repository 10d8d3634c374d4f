WITH event_dates AS (
    SELECT DISTINCT CAST(left(dt_hr_transacao, 10) AS DATE) AS d
    FROM card_transactions
    WHERE regexp_full_match(left(dt_hr_transacao, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(left(dt_hr_transacao, 10) AS DATE) IS NOT NULL
)
, shifted AS (
    SELECT d,
           CAST(d - INTERVAL 12 MONTH AS DATE) AS a,
           CAST(d + INTERVAL 12 MONTH AS DATE) AS b
    FROM event_dates
), steps AS (
    SELECT d, a, b,
           (dayofweek(d) - dayofweek(a) + 7) % 7 AS up,
           (dayofweek(b) - dayofweek(d) + 7) % 7 AS down
    FROM shifted
)
SELECT d AS dt_data,
       CASE WHEN (month(d) = 12 AND day(d) IN (24, 25, 31)) OR (month(d) = 1 AND day(d) = 1) THEN a
            ELSE CAST(a + CAST(CASE WHEN up = 0 THEN 7 ELSE up END AS INTEGER) AS DATE) END AS dt_data_mds_aa,
       CASE WHEN (month(d) = 12 AND day(d) IN (24, 25, 31)) OR (month(d) = 1 AND day(d) = 1) THEN b
            ELSE CAST(b - CAST(CASE WHEN down = 0 THEN 7 ELSE down END AS INTEGER) AS DATE) END AS dt_data_mds_ap
FROM steps
