-- uses the mart tables
SELECT ds_uf, CAST(rank AS INTEGER) AS rank, ds_municipio, n_transactions FROM (
    SELECT l.ds_uf, l.ds_municipio, count(*) AS n_transactions,
           row_number() OVER (PARTITION BY l.ds_uf ORDER BY count(*) DESC, l.ds_municipio ASC) AS rank
    FROM fact f JOIN dm_loc_geografica l ON l.sk = f.dm_loc_geografica_sk
    WHERE f.dm_loc_geografica_sk <> '-1'
    GROUP BY l.sk, l.ds_uf, l.ds_municipio
)
WHERE rank <= 5
