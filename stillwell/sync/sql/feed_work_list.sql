-- needs: feed_catalog
SELECT DISTINCT series_id, trim(source_url, ' ') AS url
FROM feed_catalog WHERE source_organization = 'USGS' AND series_id IS NOT NULL AND source_url IS NOT NULL
