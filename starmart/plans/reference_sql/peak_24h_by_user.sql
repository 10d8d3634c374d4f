-- uses the mart tables
, timed AS (
    SELECT * FROM (
        SELECT cd_usuario, coalesce(CAST(vlr_transacao AS DECIMAL(38, 2)), 0) AS amount,
               CASE WHEN regexp_full_match(dt_hr_transacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?')
                THEN TRY_CAST(replace(dt_hr_transacao, 'T', ' ') AS TIMESTAMP) END AS instant
        FROM kept WHERE cd_usuario <> ''
    ) WHERE instant IS NOT NULL
), spans AS (
    SELECT s.cd_usuario, s.instant, count(*) AS n, sum(r.amount) AS amount
    FROM (SELECT DISTINCT cd_usuario, instant FROM timed) s
    JOIN timed r ON r.cd_usuario = s.cd_usuario AND r.instant >= s.instant AND r.instant < s.instant + INTERVAL 24 HOUR
    GROUP BY s.cd_usuario, s.instant
)
SELECT cd_usuario, n AS peak_count, instant AS peak_start, CAST(amount AS DECIMAL(38, 2)) AS peak_amount
FROM spans
QUALIFY row_number() OVER (PARTITION BY cd_usuario ORDER BY n DESC, instant) = 1
