WITH cell AS (
    SELECT row_no, target_table, len(cells) AS width, generate_subscripts(cells, 1) AS place, unnest(cells) AS text
    FROM load_rows
),
layout(target_table, width, place, name, kind) AS (
    VALUES ('purchases', 3, 1, 'customer_id', 'text'), ('purchases', 3, 2, 'order_date', 'date'),
           ('purchases', 3, 3, 'product_id', 'bigint'),
           ('menu', 3, 1, 'product_id', 'bigint'), ('menu', 3, 2, 'product_name', 'text'),
           ('menu', 3, 3, 'price', 'int'),
           ('members', 2, 1, 'customer_id', 'text'), ('members', 2, 2, 'join_date', 'date')
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, ' *\d{4}-\d\d-\d\d *') AND trim(text, ' ') >= '0001'
                THEN TRY_CAST(text AS DATE) END AS day,
           CASE WHEN regexp_full_match(text, ' *[+-]?\d+ *') THEN TRY_CAST(text AS BIGINT) END AS number
    FROM cell JOIN layout USING (target_table, width, place)
)
SELECT target_table,
       any_value(text) FILTER (name = 'customer_id') AS customer_id,
       any_value(day) FILTER (name = 'order_date') AS order_date,
       any_value(number) FILTER (name = 'product_id') AS product_id,
       any_value(text) FILTER (name = 'product_name') AS product_name,
       any_value(TRY_CAST(number AS INTEGER)) FILTER (name = 'price') AS price,
       any_value(day) FILTER (name = 'join_date') AS join_date
FROM typed
GROUP BY row_no, target_table
HAVING bool_and(text IS NULL OR CASE kind WHEN 'date' THEN day IS NOT NULL
                                          WHEN 'bigint' THEN number IS NOT NULL
                                          WHEN 'int' THEN TRY_CAST(number AS INTEGER) IS NOT NULL
                                          ELSE true END)
