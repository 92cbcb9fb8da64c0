WITH fetches AS (
    SELECT DISTINCT capture_id, timezone('Africa/Cairo', fetched_at) AS local_time, kind,
           http_status IS DISTINCT FROM 200 OR html IS NULL AS failed
    FROM captures
)
SELECT local_time::DATE AS fetch_date, hour(local_time)::INT AS fetch_hour, kind, count(*) AS n_captures,
       count(*) FILTER (failed) AS n_failed, n_failed / n_captures AS failure_rate
FROM fetches
GROUP BY 1, 2, 3
