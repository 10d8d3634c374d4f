-- uses the mart tables
SELECT t.cd_transacao, t.dt_hr_transacao, d.sk AS dm_tempo_sk
FROM card_transactions t LEFT JOIN dm_tempo d ON d.sk = regexp_replace(left(t.dt_hr_transacao, 10), '[^0-9]', '', 'g')
