SELECT DISTINCT mtd_captura, mtd_pagamento
FROM card_transactions
