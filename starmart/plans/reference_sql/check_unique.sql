SELECT cd_transacao, count(*) AS n_rows
FROM card_transactions
WHERE cd_transacao IS NOT NULL
GROUP BY cd_transacao
HAVING count(*) > 1
