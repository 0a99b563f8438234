-- Every entry of every distinct exclusions or extras list, with the number of pizzas that carry the list.
WITH change AS (
    SELECT kind, list, count(*) AS pizzas
    FROM (UNPIVOT (${delivery/clean_items}) ON exclusions, extras INTO NAME kind VALUE list)
    GROUP BY ALL
)
SELECT kind, list, pizzas, place, rtrim(written, ' ') AS token,
       CASE WHEN regexp_full_match(written, ' *[+-]?\d+ *') THEN TRY_CAST(written AS HUGEINT) END AS topping_id
FROM change, unnest(string_split(list, ',')) WITH ORDINALITY AS entry(written, place)
