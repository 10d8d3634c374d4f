SELECT cd_usuario, cd_transacao, count(*) AS n_rows
FROM card_transactions
GROUP BY cd_usuario, cd_transacao
HAVING count(*) > 1
