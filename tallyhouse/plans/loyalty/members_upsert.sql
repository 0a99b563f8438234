WITH usable AS (
    SELECT row_no, cells[1] AS customer_id, TRY_CAST(cells[2] AS DATE) AS new_date
    FROM load_rows
    WHERE target_table = 'members' AND len(cells) = 2 AND customer_id IS NOT NULL AND new_date >= DATE '0001-01-01'
      AND regexp_full_match(cells[2], ' *\d{4}-\d\d-\d\d *')
),
change AS (SELECT customer_id, arg_max(new_date, row_no) AS new_date FROM usable GROUP BY ALL)
SELECT coalesce(stored.customer_id, change.customer_id) AS customer_id,
       coalesce(new_date, stored.join_date) AS join_date,
       CASE WHEN stored.customer_id IS NULL THEN 'inserted'
            WHEN new_date IS NULL OR new_date = stored.join_date THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM (${loyalty/first_join_dates}) AS stored FULL JOIN change ON stored.customer_id = change.customer_id
