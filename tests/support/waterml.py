"""Builders for small WaterML test documents."""


def value(timestamp: str | None, text: str, offset: str | None = None) -> str:
    attributes = "".join(
        f' {k}="{v}"'
        for k, v in (("dateTime", timestamp), ("timeOffset", offset))
        if v is not None
    )
    return f"<value{attributes}>{text}</value>"


def make_feed_document(
    *values: str, sentinel: str = "<noDataValue>-999999.0</noDataValue>", more: str = ""
) -> str:
    """Build a gauge feed response, with the feed's namespace prefix on every element."""
    series_xml = f"<timeSeries><variable>{sentinel}</variable><values>{''.join(values)}</values>{more}</timeSeries>"
    prefixed_xml = (
        series_xml.replace("</", "<%").replace("<", "<ns1:").replace("<ns1:%", "</ns1:")
    )
    return f'<ns1:timeSeriesResponse xmlns:ns1="urn:example">{prefixed_xml}</ns1:timeSeriesResponse>'


def make_values_document(
    *values: str, site: str = '<siteCode siteID="01">A-1</siteCode>'
) -> str:
    """Build a values response from a network's own service. The header is complete unless ``site`` is incomplete."""
    return (
        '<?xml version="1.0" encoding="UTF-8"?>\n<timeSeriesResponse xmlns="urn:example">\r\n<timeSeries>'
        f'<sourceInfo>{site}</sourceInfo><variable><variableCode variableID="1">Stage.m</variableCode></variable>'
        f"<values>{''.join(values)}"
        '<qualityControlLevel qualityControlLevelID="0"><qualityControlLevelCode>L0</qualityControlLevelCode>'
        '</qualityControlLevel><method methodID="1"><methodCode>M1</methodCode></method>'
        '<source sourceID="1"><sourceCode> </sourceCode></source></values></timeSeries></timeSeriesResponse>\n'
    )


def site(
    name: str = "Upper Creek",
    code: str = '<siteCode siteID="007">A-1</siteCode>',
    more: str = "",
) -> str:
    return f"<site><siteInfo><siteName>{name}</siteName>{code}</siteInfo>{more}</site>"


def make_series_element(
    code: str = "Stage.m", method: str = '<method methodID="1"/>'
) -> str:
    return (
        f'<series><variable><variableCode variableID="01">{code}</variableCode><variableName/></variable>{method}'
        '<source sourceID="1"/><qualityControlLevel qualityControlLevelID="0"/></series>'
    )


def make_sites_document(*sites: str, root: str = "sitesResponse") -> str:
    return (
        f'<!-- <other> --><w:{root} xmlns:w="urn:example">{"".join(sites)}</w:{root}>'
    )
