SELECT cd_transacao, dt_hr_transacao,
       left(dt_hr_transacao, 10) AS dt,
       right(dt_hr_transacao, 12) AS hr,
       regexp_replace(left(dt_hr_transacao, 10), '[^0-9]', '', 'g') AS date_key
FROM card_transactions
