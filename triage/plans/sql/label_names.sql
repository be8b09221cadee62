-- Label names from the packed string of the lowest id (smallest value on a tie).
WITH c AS (
  SELECT id, CASE WHEN categories IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE categories END AS categories
  FROM categories
), first AS (
  SELECT string_split(categories, ';') AS f FROM c WHERE categories IS NOT NULL
  ORDER BY id, categories LIMIT 1
)
SELECT CAST(generate_subscripts(f, 1) AS INTEGER) AS pos,
       unnest(list_transform(f, lambda x: CASE WHEN length(x) <= 2 THEN ''
                                               ELSE substr(x, 1, length(x) - 2) END)) AS name
FROM first
