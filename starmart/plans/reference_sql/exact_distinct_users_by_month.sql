SELECT left(dt_hr_transacao, 7) AS month, CAST(count(DISTINCT cd_usuario) AS DOUBLE) AS users_estimate
FROM card_transactions
WHERE cd_usuario <> ''
  AND regexp_full_match(left(dt_hr_transacao, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(left(dt_hr_transacao, 10) AS DATE) IS NOT NULL
GROUP BY 1
