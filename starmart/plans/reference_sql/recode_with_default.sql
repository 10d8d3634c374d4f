SELECT cd_transacao, cd_usuario, mtd_pagamento,
       CASE WHEN mtd_pagamento IS NOT DISTINCT FROM 'credit_card' THEN 'Cartão Crédito' ELSE 'Cartão Débito' END AS ds_mtd_pagamento
FROM card_transactions
