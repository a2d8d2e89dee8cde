-- needs: feed_work_list
SELECT series_id, coalesce(error, 'HTTP ' || status, 'no answer') AS message, count(*) AS failures,
       min(fetched_at) AS first_failed_at, max(fetched_at) AS last_failed_at
FROM waterml_responses JOIN feed_work_list USING (url)
WHERE request_type = 'feed' AND status IS DISTINCT FROM 200
GROUP BY ALL
