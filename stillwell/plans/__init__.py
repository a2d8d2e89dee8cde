"""End-to-end pipelines run by a scheduler: publish the catalog, sync its series and write reports."""
