SELECT CAST(n AS INTEGER) AS n_versions, count(*) AS n_groups
FROM (SELECT count(*) AS n FROM card_transactions GROUP BY cd_usuario, cd_transacao)
GROUP BY n
