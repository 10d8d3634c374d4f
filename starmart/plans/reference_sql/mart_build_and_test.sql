-- uses the mart tables
, keys AS (
    SELECT 'dm_bnd_cartao' AS t, sk FROM dm_bnd_cartao UNION ALL SELECT 'dm_est_transacao', sk FROM dm_est_transacao
    UNION ALL SELECT 'dm_loc_geografica', sk FROM dm_loc_geografica UNION ALL SELECT 'dm_mtd_captura', sk FROM dm_mtd_captura
    UNION ALL SELECT 'dm_mtd_pagamento', sk FROM dm_mtd_pagamento UNION ALL SELECT 'dm_usuario', sk FROM dm_usuario
    UNION ALL SELECT 'dm_tempo', sk FROM dm_tempo
), counted AS (
    SELECT t, sk, count(*) AS n FROM keys GROUP BY t, sk
), tests AS (
    SELECT t AS table_name, 'unique' AS test_name, count(*) FILTER (sk IS NOT NULL AND n > 1) AS n_violations FROM counted GROUP BY t
    UNION ALL
    SELECT t, 'not_null', CAST(coalesce(sum(n) FILTER (sk IS NULL), 0) AS BIGINT) FROM counted GROUP BY t
    UNION ALL
    SELECT 'ft_transacoes_usuarios', 'grain', count(*)
    FROM (SELECT cd_transacao, dm_usuario_sk FROM fact GROUP BY cd_transacao, dm_usuario_sk HAVING count(*) > 1)
)
SELECT *, n_violations = 0 AS passed FROM tests
