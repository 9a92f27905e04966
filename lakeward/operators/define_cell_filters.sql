-- Cell filters in force after replaying creates and deletes in seq order.
WITH filters AS (
  SELECT db, table_name, filter_name, l.filter_expression, l.excluded_columns, l.seq AS defined_seq
  FROM (SELECT db, table_name, filter_name, arg_max({'op': op, 'filter_expression': filter_expression,
          'excluded_columns': excluded_columns, 'seq': seq}, seq) AS l
        FROM filter_changes GROUP BY ALL)
  WHERE l.op = 'CREATE'
)
SELECT * FROM filters
