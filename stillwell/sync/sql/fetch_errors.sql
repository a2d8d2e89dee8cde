-- needs: feed_work_list
SELECT series_id, count(*) FILTER (failed) AS failures,
       string_agg(coalesce(error, 'HTTP ' || status, 'no answer'), ' | ' ORDER BY response_id) FILTER (failed)
           AS messages,
       max(fetched_at) FILTER (failed) AS last_failed_at, NOT arg_max(failed, response_id) AS recovered
FROM (SELECT *, status IS DISTINCT FROM 200 AS failed FROM waterml_responses WHERE request_type = 'feed')
JOIN feed_work_list USING (url)
GROUP BY series_id HAVING failures > 0
