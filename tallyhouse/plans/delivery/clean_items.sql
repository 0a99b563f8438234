SELECT * REPLACE (
    if(lower(rtrim(exclusions, ' ')) <> 'null', rtrim(exclusions, ' '), '') AS exclusions,
    if(lower(rtrim(extras, ' ')) <> 'null', rtrim(extras, ' '), '') AS extras
)
FROM customer_orders
