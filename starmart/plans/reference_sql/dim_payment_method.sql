-- uses the mart tables
SELECT sk, ds_mtd_pagamento, DATE '2025-01-20' AS dt_incl_reg, 'prod' AS usr_incl_reg FROM dm_mtd_pagamento
