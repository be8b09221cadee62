-- One row per packed row and field, positions from 1.
WITH c AS (
  SELECT id, CASE WHEN categories IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE categories END AS categories
  FROM categories
), s AS (
  SELECT id, string_split(categories, ';') AS f FROM c WHERE categories IS NOT NULL
)
SELECT id, CAST(generate_subscripts(f, 1) AS INTEGER) AS pos, unnest(f) AS field FROM s
