SELECT mun_usuario, uf_usuario, md5(mun_usuario || uf_usuario) AS sk
FROM card_transactions
