-- uses the mart tables
, paid AS (
    SELECT * FROM (
        SELECT cd_usuario, cd_transacao, CAST(vlr_transacao AS DECIMAL(38, 2)) AS amount,
               CASE WHEN regexp_full_match(dt_hr_transacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?')
                THEN TRY_CAST(replace(dt_hr_transacao, 'T', ' ') AS TIMESTAMP) END AS charged_at
        FROM kept WHERE cd_usuario <> '' AND cd_transacao <> '' AND upper(est_transacao) = 'PAID'
    ) WHERE charged_at IS NOT NULL AND amount > 0
), marked AS (
    SELECT *, CASE WHEN charged_at <= lag(charged_at) OVER w + INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS starts
    FROM paid WINDOW w AS (PARTITION BY cd_usuario, amount ORDER BY charged_at, cd_transacao)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY cd_usuario, amount ORDER BY charged_at, cd_transacao ROWS UNBOUNDED PRECEDING) AS series
    FROM marked
)
SELECT cd_usuario, cd_transacao, charged_at, amount, min(charged_at) OVER s AS series_start,
       row_number() OVER (PARTITION BY cd_usuario, amount, series ORDER BY charged_at, cd_transacao) AS charge_no,
       count(*) OVER s AS n_charges
FROM numbered
WINDOW s AS (PARTITION BY cd_usuario, amount, series)
QUALIFY count(*) OVER s > 1
