SELECT cd_transacao, vlr_transacao, CAST(vlr_transacao AS DOUBLE) AS vl_transacao
FROM card_transactions
