-- needs: feed_work_list, store_marks
WITH dated AS (
    SELECT *, regexp_extract(url, '^([^?#]*\?(?:[^#]*?&)??startDT=)([^&#]*)(.*)', ['head', 'since', 'tail']) AS part
    FROM feed_work_list
), entries AS (
    SELECT series_id, url, part, coalesce(end_ts::DATE, try_cast(part.since[:10] AS DATE)) AS first_day
    FROM dated LEFT JOIN store_marks USING (series_id)
    WHERE regexp_matches(part.since, '^\d{4}-\d\d-\d\d') AND year(try_cast(part.since[:10] AS DATE)) > 0
), listed_days AS (
    SELECT series_id, url, part, unnest(generate_series(first_day, DATE '2024-04-01', INTERVAL 1 DAY))::DATE AS d
    FROM entries
)
SELECT series_id, url, min(d) AS start_date, max(d) AS end_date,
       any_value(part.head) || min(d) || any_value(part.tail) || '&endDT=' || max(d) AS fetch_url
FROM listed_days GROUP BY series_id, url, date_trunc('month', d)
