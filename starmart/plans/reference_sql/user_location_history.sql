WITH instants AS (
    SELECT cd_usuario, instant, max(place) AS place
    FROM (
        SELECT cd_usuario, {'city': trim(upper(strip_accents(mun_usuario)), ' '), 'state': trim(upper(strip_accents(uf_usuario)), ' ')} AS place,
               CASE WHEN regexp_full_match(dt_hr_transacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?')
                THEN TRY_CAST(replace(dt_hr_transacao, 'T', ' ') AS TIMESTAMP) END AS instant
        FROM card_transactions WHERE cd_usuario <> '' AND mun_usuario <> '' AND uf_usuario <> ''
    )
    WHERE instant IS NOT NULL GROUP BY cd_usuario, instant
), changes AS (
    SELECT * FROM (
        SELECT *, lag(place) OVER (PARTITION BY cd_usuario ORDER BY instant) AS place_before FROM instants
    ) WHERE place_before IS NULL OR place <> place_before
), periods AS (
    SELECT cd_usuario, instant AS valid_from, lead(instant) OVER (PARTITION BY cd_usuario ORDER BY instant) AS valid_to,
           place.city AS ds_municipio, place.state AS ds_uf
    FROM changes
)
SELECT *, valid_to IS NULL AS is_current FROM periods
