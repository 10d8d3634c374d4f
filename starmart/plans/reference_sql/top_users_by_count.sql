SELECT CAST(rank AS INTEGER) AS rank, cd_usuario, n_rows FROM (
    SELECT cd_usuario, n_rows, row_number() OVER (ORDER BY n_rows DESC, cd_usuario ASC) AS rank
    FROM (SELECT cd_usuario, count(*) AS n_rows FROM card_transactions WHERE cd_usuario <> '' GROUP BY cd_usuario)
)
WHERE rank <= 10
