-- uses the mart tables
SELECT t.cd_transacao, t.cd_usuario, coalesce(d.sk, '-1') AS dm_usuario_sk
FROM card_transactions t LEFT JOIN dm_usuario d ON d.sk = md5(t.cd_usuario)
