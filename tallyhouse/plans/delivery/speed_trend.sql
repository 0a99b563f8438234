WITH monthly AS (
    SELECT runner_id, date_trunc('month', pickup_time)::DATE AS month, count(*) AS trips,
           sum(distance) AS km, sum(duration) / 60 AS hours
    FROM (${delivery/clean_runs_nulls})
    WHERE cancellation = '' AND runner_id IS NOT NULL AND pickup_time IS NOT NULL AND distance > 0 AND duration > 0
    GROUP BY ALL
)
SELECT this.runner_id, this.month, this.trips, this.km / this.hours AS speed_kmh,
       sum(recent.km) / sum(recent.hours) AS speed_3m_kmh,
       speed_kmh / max(recent.km / recent.hours) FILTER (recent.month = this.month - INTERVAL 1 MONTH) AS speed_ratio
FROM monthly AS this
JOIN monthly AS recent
  ON recent.runner_id = this.runner_id AND recent.month BETWEEN this.month - INTERVAL 2 MONTH AND this.month
GROUP BY this.runner_id, this.month, this.trips, this.km, this.hours
