-- uses the mart tables
, members AS (
    SELECT l.*, trim(upper(strip_accents(ds_municipio)), ' ') AS city, trim(upper(strip_accents(ds_uf)), ' ') AS state,
           (SELECT count(*) FROM fact f WHERE f.dm_loc_geografica_sk = l.sk) AS n_transactions
    FROM dm_loc_geografica l WHERE sk <> '-1'
)
SELECT sk, ds_municipio, ds_uf,
       first_value(sk) OVER (PARTITION BY city, state ORDER BY n_transactions DESC, ds_municipio, ds_uf) AS master_sk, n_transactions
FROM members
