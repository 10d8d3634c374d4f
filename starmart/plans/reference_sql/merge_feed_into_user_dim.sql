WITH activity AS (
    SELECT CAST(cd_usuario AS VARCHAR) AS bk,
           min(strftime(dt_hr_transacao, '%Y-%m-%d')) AS new_first,
           max(strftime(dt_hr_transacao, '%Y-%m-%d')) AS new_last
    FROM card_transaction_feed
    WHERE cd_usuario IS NOT NULL AND dt_hr_transacao IS NOT NULL
    GROUP BY 1
), merged AS (
    SELECT coalesce(p.bk, a.bk) AS bk, p.sk, p.dt_incl_reg, p.usr_incl_reg,
           p.dt_ultima_transacao AS old_last, p.dt_primeira_transacao AS old_first,
           CASE WHEN a.bk IS NULL THEN p.dt_ultima_transacao
                WHEN p.dt_ultima_transacao IS NULL THEN a.new_last
                ELSE greatest(p.dt_ultima_transacao, a.new_last) END AS last_day,
           CASE WHEN a.bk IS NULL THEN p.dt_primeira_transacao
                WHEN p.dt_primeira_transacao IS NULL THEN a.new_first
                ELSE least(p.dt_primeira_transacao, a.new_first) END AS first_day
    FROM user_dim_prior p FULL OUTER JOIN activity a ON p.bk = a.bk
)
SELECT coalesce(sk, md5(bk)) AS sk, bk, last_day AS dt_ultima_transacao, first_day AS dt_primeira_transacao,
       CASE WHEN sk IS NULL OR last_day IS DISTINCT FROM old_last OR first_day IS DISTINCT FROM old_first
            THEN DATE '2025-01-20' ELSE dt_incl_reg END AS dt_incl_reg,
       CASE WHEN sk IS NULL OR last_day IS DISTINCT FROM old_last OR first_day IS DISTINCT FROM old_first
            THEN 'prod' ELSE usr_incl_reg END AS usr_incl_reg
FROM merged
