-- uses the mart tables
SELECT t.cd_transacao, t.mun_usuario, t.uf_usuario, d.sk AS dm_loc_geografica_sk
FROM card_transactions t LEFT JOIN dm_loc_geografica d ON d.sk = md5(t.mun_usuario || t.uf_usuario)
