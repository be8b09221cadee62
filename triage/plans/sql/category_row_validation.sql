-- Packed rows that fail decoding against the label names, with the first failing check.
WITH c AS (
  SELECT id, CASE WHEN categories IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE categories END AS categories
  FROM categories
), first AS (
  SELECT string_split(categories, ';') AS f FROM c WHERE categories IS NOT NULL
  ORDER BY id, categories LIMIT 1
), names AS (
  SELECT list_transform(f, lambda x: CASE WHEN length(x) <= 2 THEN ''
                                          ELSE substr(x, 1, length(x) - 2) END) AS n
  FROM first
), checked AS (
  SELECT c.id, c.categories,
         CASE WHEN c.categories IS NULL THEN 'null'
              WHEN len(string_split(c.categories, ';')) <> len(names.n) THEN 'field_count'
              WHEN list_transform(string_split(c.categories, ';'),
                                  lambda x: CASE WHEN length(x) <= 2 THEN ''
                                                 ELSE substr(x, 1, length(x) - 2) END) <> names.n
                THEN 'name_mismatch'
              WHEN NOT list_bool_and(list_transform(string_split(c.categories, ';'),
                                  lambda x: regexp_full_match(right(x, 1), '[0-9]')))
                THEN 'bad_value'
         END AS reason
  FROM c, names
)
SELECT id, categories, reason FROM checked WHERE reason IS NOT NULL
