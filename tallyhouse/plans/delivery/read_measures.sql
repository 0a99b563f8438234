-- Raw runs with each measure's value and whether it was sent as a placeholder.
SELECT *,
       CASE WHEN regexp_full_match(pickup_time, ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
                 AND trim(pickup_time, ' ') >= '0001'
            THEN TRY_CAST(trim(pickup_time, ' ') AS TIMESTAMP) END AS pickup,
       nullif(TRY_CAST(regexp_extract(lower(distance), '^ *(\d+(\.\d+)?) *(km)? *$', 1) AS DOUBLE), 'inf') AS km,
       TRY_CAST(regexp_extract(lower(duration), '^ *(\d+) *(mins|minutes?)? *$', 1) AS INTEGER) AS minutes,
       lower(trim(pickup_time, ' ')) IN ('', 'null') AS no_pickup,
       lower(trim(distance, ' ')) IN ('', 'null') AS no_km,
       lower(trim(duration, ' ')) IN ('', 'null') AS no_minutes,
       if(lower(rtrim(cancellation, ' ')) <> 'null', rtrim(cancellation, ' '), '') AS reason
FROM runner_orders
