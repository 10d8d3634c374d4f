SELECT cd_usuario,
       max(left(dt_hr_transacao, 10)) AS dt_ultima_transacao,
       min(left(dt_hr_transacao, 10)) AS dt_primeira_transacao
FROM card_transactions
GROUP BY cd_usuario
