SELECT cd_transacao, cd_usuario, md5(cd_usuario) AS sk
FROM card_transactions
