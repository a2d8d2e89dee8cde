-- The gauge list with its keys and store links.
WITH parsed AS (
    SELECT *, string_split(regexp_extract(split_part(trim(source_url, ' '), '#', 1), '(?s)\?(.*)', 1), '&') AS pairs
    FROM feed_series
), joined AS (
    SELECT * EXCLUDE (pairs),
           'usgs_' || site_name || '_' || variable_code || '_' || source_data_service_id || '_' || coalesce(
               [pair[8:] FOR pair IN pairs IF starts_with(pair, 'statCd=')][1],
               [pair[13:] FOR pair IN pairs IF starts_with(pair, 'parameterCd=')][1]
           ) AS key_text
    FROM parsed
), keyed AS (
    SELECT * EXCLUDE (key_text),
           translate(replace(url_encode(rtrim(regexp_replace(key_text, '[[:space:]]+', ' ', 'g'), ' ')), '~', '%7E'),
                     '%.-', '___') AS series_id
    FROM joined
)
SELECT * EXCLUDE (result_uuid, series_id, no_data_value),
       'https://store.example/query?db=sensors&q=SELECT%20%2A%20FROM%20%22' || series_id || '%22' AS store_url,
       result_uuid, series_id, no_data_value
FROM keyed
