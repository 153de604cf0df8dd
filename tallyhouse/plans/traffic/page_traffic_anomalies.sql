WITH hourly AS (
    SELECT pid, date_trunc('hour', arrived_at) AS hour_start, count(*) AS clicks
    FROM page_clicks GROUP BY ALL
),
-- Any other hour has neither clicks nor a baseline.
examined AS (
    SELECT DISTINCT pid, hour_start + to_days(CAST(later AS INTEGER)) AS examined_hour
    FROM hourly, range(8) AS week(later)
    WHERE examined_hour > (SELECT min(hour_start) FROM hourly) + INTERVAL 168 HOUR
      AND examined_hour < (SELECT max(hour_start) FROM hourly)
),
compared AS (
    SELECT pid, examined_hour AS hour_start,
           max(coalesce(clicks, 0)) FILTER (ago = 0) AS clicks,
           CAST(median(coalesce(clicks, 0)) FILTER (ago > 0) AS BIGINT) AS baseline
    FROM (
        SELECT *, examined_hour - to_days(CAST(ago AS INTEGER)) AS hour_start
        FROM examined, range(8) AS week(ago)
    ) LEFT JOIN hourly USING (pid, hour_start)
    GROUP BY pid, examined_hour
)
SELECT *, CASE WHEN clicks > baseline THEN 'spike' ELSE 'drop' END AS finding
FROM compared
WHERE clicks > 2 * baseline + 5 OR baseline > 2 * clicks + 5
