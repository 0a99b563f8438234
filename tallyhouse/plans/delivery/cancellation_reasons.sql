SELECT trim(regexp_replace(lower(cancellation), '[ \t\r\n]+', ' ', 'g'), ' ') AS reason, count(*) AS runs,
       count(DISTINCT runner_id) AS runners, runs / sum(runs) OVER () AS share
FROM (${delivery/clean_runs})
WHERE cancellation <> ''
GROUP BY reason
