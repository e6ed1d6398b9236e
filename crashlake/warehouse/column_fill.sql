-- Every column of {source} with its position, its type and the number of rows that fill it.
WITH summary AS (
    SELECT {'data_type': lower(typeof(first(COLUMNS(*)))), 'n_filled': count(COLUMNS(*))} FROM {source}
)
SELECT '{source}' AS model, (row_number() OVER ())::INTEGER AS position, column_name,
       replace(figures.data_type, 'varchar', 'string').replace('integer', 'int') AS data_type, figures.n_filled
FROM summary UNPIVOT (figures FOR column_name IN (*))
