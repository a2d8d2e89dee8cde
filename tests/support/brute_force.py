"""Brute-force Python reference implementations of the jobs that cannot be expressed in SQL."""

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import date, datetime
from urllib.parse import quote
from xml.etree import ElementTree

from stillwell.plain_sql import load_query
from tests.support.compare import run_sql, read_table_rows, to_tuples

MISSING_ELEMENT = ElementTree.Element("missing")


def number(text: str) -> float | None:
    if re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
    ) and math.isfinite(float(text)):
        return float(text)
    return None


def offset(text: str | None) -> float | None:
    match = re.fullmatch(r"([+-])(\d\d):(\d\d)", text or "", re.ASCII)
    return match and int(f"{match[1]}1") * (int(match[2]) + int(match[3]) / 60)


def parse_timestamp(text: str) -> datetime | None:
    match = re.match(r"\d{4}-\d\d-\d\d(\Z|T([01]\d|2[0-3]):\d\d:\d\d)", text, re.ASCII)
    try:
        return match and datetime.fromisoformat(match[0])
    except ValueError:
        return None


def build_wof_key(*parts) -> str | None:
    if None in parts:
        return None
    return re.sub(
        r"\W",
        "_",
        quote("_".join(map(str, ["wof", *parts])), safe="").replace("~", "%7E"),
    )


def child(element: ElementTree.Element, *path: str) -> ElementTree.Element:
    for tag in path:
        element = next(element.iterfind(f"{{*}}{tag}"), MISSING_ELEMENT)
    return element


def parse_xml_root(response: dict) -> ElementTree.Element:
    try:
        return (
            ElementTree.fromstring(response["body"] or "")
            if response["status"] == 200
            else MISSING_ELEMENT
        )
    except ElementTree.ParseError:
        return MISSING_ELEMENT


@dataclass
class Point:
    position: int
    ts: datetime | None
    text: str | None
    offset_text: str | None

    @property
    def reading(self) -> tuple:
        return number(self.text), offset(self.offset_text)


@dataclass
class Document:
    response_id: int
    request_type: str
    url: str
    verdict: str
    header: list
    points: list[Point] = field(default_factory=list)

    @property
    def is_described(self) -> bool:
        return self.verdict in ("ok", "no_points") and all(self.header)

    def readings(self) -> dict[datetime, tuple]:
        """Return the value and UTC offset of the last numeric point at each timestamp."""
        return {
            point.ts: point.reading
            for point in self.points
            if point.reading[0] is not None
        }


def documents(data_dir: str, *request_types: str) -> list[Document]:
    """Parse the time-series responses of the given request types, in arrival order."""
    responses = sorted(
        read_table_rows(data_dir, "waterml_responses"),
        key=lambda response: response["response_id"],
    )
    return [
        _parse_response(response)
        for response in responses
        if response["request_type"] in request_types
    ]


def _parse_response(response: dict) -> Document:
    is_feed = response["request_type"] == "feed"
    root = parse_xml_root(response)
    series = child(root, "timeSeries")
    values_block = child(series, "values")
    timestamped_values = [
        (value, value.get("dateTime"))
        for value in values_block.iterfind("{*}value[@dateTime]")
    ]
    points = [
        Point(
            position,
            parse_timestamp(ts_text),
            value.text,
            ts_text[-6:] if is_feed else value.get("timeOffset"),
        )
        for position, (value, ts_text) in enumerate(timestamped_values, 1)
    ]
    checks = {
        "fetch_failed": response["status"] != 200,
        "empty": not response["body"],
        "malformed": root is MISSING_ELEMENT,
        "no_series": series is MISSING_ELEMENT,
        "no_sentinel": is_feed and not child(series, "variable", "noDataValue").text,
        "no_values": values_block is MISSING_ELEMENT,
        "empty_value": any(not point.text for point in points),
        "bad_time": any(point.ts is None for point in points),
        "no_offset": any(point.offset_text is None for point in points),
        "no_points": not points,
    }
    verdict = next((name for name, failed in checks.items() if failed), "ok")
    site = child(series, "sourceInfo", "siteCode")
    variable = child(series, "variable", "variableCode")
    header = [site.text, site.get("siteID"), variable.text, variable.get("variableID")]
    for tag in ("method", "source", "qualityControlLevel"):
        header += [
            child(values_block, tag, f"{tag}Code").text,
            child(values_block, tag).get(f"{tag}ID"),
        ]
    valid_points = points if verdict == "ok" else []
    return Document(
        response["response_id"],
        response["request_type"],
        response["url"],
        verdict,
        header,
        valid_points,
    )


def parse_site_fields(site: ElementTree.Element) -> tuple:
    """Return the site's code, ID and name."""
    code = child(site, "siteInfo", "siteCode")
    return (
        code.text,
        code.get("siteID") or None,
        child(site, "siteInfo", "siteName").text,
    )


def reference_listed_sites(data_dir: str, *request_types: str) -> list[tuple]:
    return [
        (response["response_id"], position, *parse_site_fields(site))
        for response in read_table_rows(data_dir, "waterml_responses")
        if response["request_type"] in request_types
        and parse_xml_root(response).tag.split("}")[-1] == "sitesResponse"
        for position, site in enumerate(parse_xml_root(response).iterfind("{*}site"), 1)
    ]


def reference_offered_series(data_dir: str) -> list[tuple]:
    rows = []
    for response in read_table_rows(data_dir, "waterml_responses"):
        site = (
            child(parse_xml_root(response), "site")
            if response["request_type"] == "site_info"
            else MISSING_ELEMENT
        )
        site_code, _, site_name = parse_site_fields(site)
        for position, series in enumerate(
            child(site, "seriesCatalog").iterfind("{*}series"), 1
        ):
            code = child(series, "variable", "variableCode")
            fields = [
                code.get("variableID"),
                code.text,
                child(series, "variable", "variableName").text,
            ]
            fields += [
                child(series, tag).get(f"{tag}ID")
                for tag in ("method", "source", "qualityControlLevel")
            ]
            rows.append(
                (
                    response["response_id"],
                    position,
                    site_name,
                    site_code,
                    *[text or None for text in fields],
                )
            )
    return rows


def fetch_sql_rows(query_name: str, data_dir: str) -> list[tuple]:
    return to_tuples(run_sql(load_query(query_name), data_dir))


def rows_to_store(rows) -> dict[tuple, tuple]:
    return {
        (series_id, ts): (value, utc_offset)
        for series_id, ts, value, utc_offset in rows
    }


def store_to_rows(store: dict[tuple, tuple]) -> list[tuple]:
    return [(*key, *point) for key, point in store.items()]


def read_stored_points(data_dir: str) -> dict[tuple, tuple]:
    return rows_to_store(
        point.values() for point in read_table_rows(data_dir, "stored_points")
    )


def compute_watermarks(store: dict[tuple, tuple]) -> dict[str, datetime]:
    watermarks = defaultdict(lambda: datetime.min)
    for series_id, ts in store:
        watermarks[series_id] = max(watermarks[series_id], ts.replace(microsecond=0))
    return watermarks


def get_latest_responses(responses: list[dict]) -> dict[str, dict]:
    return {
        row["url"]: row
        for row in sorted(responses, key=lambda response: response["response_id"])
    }


def get_document_for_url(url: str, responses_by_url: dict[str, dict]) -> Document:
    return (
        _parse_response(responses_by_url[url])
        if url in responses_by_url
        else Document(0, "", url, "fetch_failed", [None])
    )


def reference_store_after_planned_fetches(data_dir: str) -> list[tuple]:
    store = read_stored_points(data_dir)
    responses_by_url = get_latest_responses(
        read_table_rows(data_dir, "feed_slice_responses")
    )
    watermarks = compute_watermarks(store)
    first_failed_dates = defaultdict(lambda: date.max)
    requests = sorted(
        (url, series_id, start)
        for series_id, _, start, _, url in fetch_sql_rows("monthly_requests", data_dir)
    )
    for url, series_id, start in requests:
        if get_document_for_url(url, responses_by_url).verdict not in (
            "ok",
            "no_points",
        ):
            first_failed_dates[series_id] = min(first_failed_dates[series_id], start)
    for url, series_id, _ in requests:
        readings = get_document_for_url(url, responses_by_url).readings().items()
        store |= {
            (series_id, ts): point
            for ts, point in readings
            if ts >= watermarks[series_id] and ts.date() < first_failed_dates[series_id]
        }
    return store_to_rows(store)


def reference_harvest(data_dir: str) -> list[tuple]:
    """Return the expected outcome of each values request found by crawling all site lists."""
    responses = read_table_rows(data_dir, "waterml_responses")
    urls_by_id = {row["response_id"]: row["url"] for row in responses}
    responses_by_url = get_latest_responses(responses)
    params_by_url = defaultdict(list)
    values_urls = set()
    for (
        response_id,
        _,
        _,
        _,
        variable_id,
        _,
        _,
        method_id,
        _,
        _,
    ) in reference_offered_series(data_dir):
        if (
            variable_id
            and method_id
            and responses_by_url[urls_by_id[response_id]]["response_id"] == response_id
        ):
            params_by_url[urls_by_id[response_id]].append(
                f"variable={variable_id}&method={method_id}"
            )
    for response_id, _, _, site_id, _ in reference_listed_sites(data_dir, "sites"):
        service_url = urls_by_id[response_id].rpartition("/")[0]
        values_urls |= {
            f"{service_url}/datavalues?site={site_id}&{params}"
            for params in params_by_url[f"{service_url}/siteinfo?site={site_id}"]
        }

    points = defaultdict(dict)
    source_url_by_point = {}
    outcomes = []
    for (series_id, ts), (reading, _) in read_stored_points(data_dir).items():
        points[series_id][ts] = reading
    for url in sorted(values_urls):
        document, key = get_document_for_url(url, responses_by_url), None
        if document.is_described:
            key = build_wof_key(*[document.header[i] for i in (0, 2, 9, 7, 5)])
            for ts, (reading, _) in document.readings().items():
                points[key][ts], source_url_by_point[key, ts] = reading, url
        outcomes.append((url, document.verdict, key))
    point_counts = Counter(source_url_by_point.values())
    return [
        (
            url,
            verdict,
            key,
            point_counts[url],
            len(points[key]),
            *max(points[key].items(), default=(None, None)),
        )
        for url, verdict, key in outcomes
    ]


def reference_gauge_load(
    data_dir: str, store: dict[tuple, tuple]
) -> tuple[dict[tuple, tuple], list[tuple]]:
    """Return the points a document sync loads into ``store``, and the work list entries that load no points."""
    watermarks = compute_watermarks(store)
    latest_docs = {document.url: document for document in documents(data_dir, "feed")}
    entries = fetch_sql_rows("feed_work_list", data_dir)

    loaded_points = {}
    skipped_entries = [
        (series_id, url, None, "not_fetched")
        for series_id, url in entries
        if url not in latest_docs
    ]
    for response_id, series_id, url in sorted(
        (latest_docs[url].response_id, s, url)
        for s, url in entries
        if url in latest_docs
    ):
        new_points = {
            (series_id, ts): point
            for ts, point in latest_docs[url].readings().items()
            if ts >= watermarks[series_id]
        }
        loaded_points |= new_points
        if not new_points:
            verdict = latest_docs[url].verdict
            skipped_entries.append(
                (
                    series_id,
                    url,
                    response_id,
                    "nothing_new" if verdict == "ok" else verdict,
                )
            )
    return loaded_points, skipped_entries


def reference_store_from_all_documents(data_dir: str) -> list[tuple]:
    entries = fetch_sql_rows("feed_work_list", data_dir)
    store = {
        (series_id, ts): point
        for document in documents(data_dir, "feed")
        for series_id, url in entries
        if url == document.url
        for ts, point in document.readings().items()
    }
    return store_to_rows(store)


def distance_m(a: tuple, b: tuple) -> float:
    """Return the haversine distance in meters between two ``(latitude, longitude)`` pairs."""
    lat_a, lat_b, delta_lat, delta_lon = map(
        math.radians, (a[0], b[0], b[0] - a[0], b[1] - a[1])
    )
    h = (
        math.sin(delta_lat / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lon / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(h, 1)))


def reference_site_clusters(sites: list[tuple], radius_m: float) -> list[tuple]:
    """Cluster ``(key, latitude, longitude)`` rows and return each key with its cluster's minimum key and size."""
    clusters = {key: {key} for key, *_ in sites}
    for key_a, *coords_a in sites:
        for key_b, *coords_b in sites:
            if (
                clusters[key_a] is not clusters[key_b]
                and distance_m(coords_a, coords_b) <= radius_m
            ):
                merged = clusters[key_a] | clusters[key_b]
                clusters.update(dict.fromkeys(merged, merged))
    return [(key, min(cluster), len(cluster)) for key, cluster in clusters.items()]


def reference_sigma_clip(points: list[tuple]) -> list[tuple]:
    """Sigma-clip ``(series_id, ts, value)`` rows and return summary statistics per series."""
    values_by_series = defaultdict(list)
    for series_id, _, value in points:
        values_by_series[series_id].append(value)
    rows = []
    for series_id, values in values_by_series.items():
        inliers, iterations = values, 0
        while iterations < 10:
            mean = math.fsum(inliers) / len(inliers)
            stddev = math.sqrt(
                math.fsum((value - mean) ** 2 for value in inliers) / len(inliers)
            )
            next_inliers = [
                value for value in inliers if abs(value - mean) <= 3 * stddev + 1e-9
            ]
            if len(next_inliers) == len(inliers):
                break
            inliers, iterations = next_inliers, iterations + 1
        rows.append(
            (
                series_id,
                iterations,
                len(inliers),
                len(values) - len(inliers),
                min(inliers),
                max(inliers),
                sum(inliers) / len(inliers),
            )
        )
    return rows
