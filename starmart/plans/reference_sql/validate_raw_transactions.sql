SELECT * FROM (
    SELECT cd_transacao, cd_usuario, dt_hr_transacao, vlr_transacao, bd_cartao, est_transacao, mtd_captura, mtd_pagamento, mun_usuario, uf_usuario,
           CASE
               WHEN coalesce(cd_transacao, '') = '' THEN 'missing_transaction'
               WHEN coalesce(cd_usuario, '') = '' THEN 'missing_user'
               WHEN NOT coalesce(regexp_full_match(dt_hr_transacao, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}'), false)
                    OR try_strptime(dt_hr_transacao, '%Y-%m-%d %H:%M:%S.%g') IS NULL THEN 'bad_time'
               WHEN NOT coalesce(regexp_full_match(vlr_transacao, '-?[0-9]+([.][0-9]+)?'), false) THEN 'bad_amount'
           END AS reason
    FROM card_transactions
)
WHERE reason IS NOT NULL
