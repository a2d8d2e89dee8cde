"""URL templates that link a catalog row to its data."""

from dataclasses import dataclass

from pyspark.sql import Column

from stillwell.functions.text import fill_template


@dataclass(frozen=True)
class LinkTemplates:
    """URL templates. Deployments replace the example hosts and keep the placeholders. Values are not URL-escaped."""

    store: str = (
        "https://store.example/query?db=sensors&q=SELECT%20%2A%20FROM%20%22{series_id}%22"
    )
    odm1: str = (
        "https://data.example/{service_path}/REST/waterml_1_1.svc/datavalues"
        "?location=odm1:{site_code}&variable=odm1:{variable_code}"
        "/methodCode={method_id}/sourceCode={source_id}/qualityControlLevelCode={level_id}&startDate=&endDate="
    )
    odm2: str = (
        "https://portal.example/rest/1_1/GetValues"
        "?location=odm2:{site_code}&variable=odm2:{variable_code}"
        "&methodCode={method_id}&sourceCode={organization_id}&qualityControlLevelCode={level_code}&startDate=&endDate="
    )

    def store_url(self, series_id: Column) -> Column:
        return fill_template(self.store, series_id=series_id)


EXAMPLE_LINK_TEMPLATES = LinkTemplates()
