-- uses the mart tables
SELECT t.cd_transacao, t.cd_usuario, t.bd_cartao, d.sk AS dm_bnd_cartao_sk
FROM card_transactions t LEFT JOIN dm_bnd_cartao d ON d.sk = md5(t.bd_cartao)
