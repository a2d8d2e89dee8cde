"""Small source tables covering edge cases. All data, including the malformed text, is synthetic."""

import itertools
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from stillwell.schemas import SOURCE_SCHEMAS
from tests.support.frames import make_arrow_table
from tests.support.waterml import (
    make_feed_document,
    make_series_element,
    site,
    make_sites_document,
    value,
    make_values_document,
)

NAN, INF = math.nan, math.inf
START = datetime(2024, 3, 8)
HOUR = timedelta(hours=1)

# Times that DST skips or repeats in the test session's time zone, plus pre-epoch and far-future timestamps.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 0, 700_000)
DST_AMBIGUOUS_TIME = datetime(2023, 11, 5, 1, 30)
EDGE_CASE_TIMESTAMPS = [
    DST_GAP_TIME,
    DST_GAP_TIME.replace(microsecond=200_000),
    DST_AMBIGUOUS_TIME,
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
]
FAR_FUTURE = datetime(9000, 1, 1)

SPECIAL_CHARS_NAME = ' Søvrel "upper", \\N\r\nreach\rof\n澄川\t\\ '
EDGE_CASE_NUMBERS = [" 7\t", "+.5", "5.", "-1E3", "-9999"]
INVALID_NUMBERS = [
    "1e999",
    "",
    "NaN",
    "Infinity",
    "1d",
    "12,5",
    "0x1F",
    "１２",
    ".",
    None,
]
GAUGE_URL_TEMPLATE = (
    "https://gauges.example/iv/?sites={}&startDT=2024-01-30&parameterCd=00091"
)


def write_table(path: Path, table_name: str, rows: list) -> None:
    """Write rows to Parquet using the declared schema of the source table ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, SOURCE_SCHEMAS[table_name]), path)


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(5)
    tables = {
        "odm_lookups": _make_lookups(),
        "odm_variables": _make_variables(),
        "odm_sites": _sites(),
        "odm1_series": _make_odm1_series(),
        "odm1_values": _make_odm1_values(rng),
        "odm2_results": _make_odm2_results(),
        "odm2_actions": [
            (1, 1, START, None, -7),
            (2, 9, START, DST_GAP_TIME, 0),
            (3, 1, DST_AMBIGUOUS_TIME, None, 5),
        ],
        "odm2_action_by": [
            (1, 1, 1),
            (2, 1, 1),
            (3, 1, 2),
            (4, 2, 1),
            (5, 3, 2),
            (6, 3, 9),
            (7, 8, 1),
        ],
        "odm2_values": _make_odm2_values(rng),
        "feed_series": _make_feed_series(),
        "waterml_responses": _make_responses(),
        "stored_points": _make_stored_points(rng),
    }
    for table_name, rows in tables.items():
        rng.shuffle(rows)
        write_table(data_dir / f"{table_name}.parquet", table_name, rows)
    write_table(
        data_dir / "feed_slice_responses.parquet",
        "waterml_responses",
        _make_slice_responses(),
    )


def _make_lookups() -> list:
    variable_codes = [
        "Stage.m",
        "Stage.m",
        "Flow_cms",
        "WTemp",
        "AirT_avg",
        "PH*µ~ +",
        None,
    ]
    return [
        ("network", 1, "north", "Lac é/=%*", "NorthService"),
        ("network", 2, "south", None, None),
        ("network", 3, "twin", "Gauges", "Twin"),
        ("network", 4, "twin", "", "Twin"),
        ("network", 5, None, "Nowhere"),
        ("unit", 1, "", "meter", "Length"),
        ("unit", 2, None, "minute", "Time"),
        ("unit", 3, "s", "second", "Time"),
        ("qc_level", 0, "L0", "As logged"),
        ("qc_level", 1, "L1", "Reviewed"),
        ("qc_level", 2, None),
        ("qc_level", 3, "L1"),
        ("processing_level", 1, "Raw"),
        ("processing_level", 2, None),
        ("method", 1, None, None, "Kit"),
        ("affiliation", 1, None, None, None, 1),
        ("affiliation", 2),
        ("organization", 1, None, "USGS", SPECIAL_CHARS_NAME),
        *[
            ("variable_level", i, code, f" Level {i}")
            for i, code in enumerate(variable_codes)
        ],
    ]


def _make_variables() -> list:
    variables = [
        ("Stage.m", "Stage", -9999.0),
        ("Flow_cms", "Discharge", None),
        ("WTemp", "Water temperature", NAN),
        ("AirT_avg", "Air temperature", 0.0),
        ("pH*µ~ +", "pH", -9999.0),
    ]
    return [
        {
            "variable_id": i,
            "source_name": source,
            "variable_code": code,
            "variable_name": name,
            "no_data_value": no_data,
        }
        for source in ("north", "south", "twin", "unregistered", "odm2")
        for i, (code, name, no_data) in enumerate(variables, 1)
    ]


def _sites() -> list:
    coordinates = [(40.0, -111.0), (40.002, -111.0), (0.0, 179.9995), (90.0, 20.0)]
    coordinates += [(-111.0, 40.0), (NAN, 1.0), (None, None)]
    return [
        (
            site_id,
            source,
            f"S{site_id} ",
            "Site",
            latitude,
            longitude,
            None,
            None,
            [" Stream", None, ""][site_id % 3],
        )
        for source in ("north", "south", "twin", "odm2")
        for site_id, (latitude, longitude) in enumerate(coordinates, 1)
    ]


def _make_odm1_series() -> list:
    base_row = {
        "source_name": "north",
        "site_id": 1,
        "site_code": "A-1",
        "site_name": SPECIAL_CHARS_NAME,
        "variable_id": 1,
        "variable_code": "Stage.m",
        "variable_units_id": 1,
        "time_units_id": 2,
        "method_id": 1,
        "source_id": 1,
        "source_description": "long " * 8_000,
        "quality_control_level_id": 0,
        "begin_date_time": DST_GAP_TIME,
        "begin_date_time_utc": DST_GAP_TIME + timedelta(hours=5, minutes=45),
        "end_date_time": DST_GAP_TIME,
        "value_count": 5,
    }
    overrides = [
        {},
        {"site_name": ""},
        {"site_name": None, "site_code": "also A-1"},
        {"source_name": "south"},
        {"source_name": "twin"},
        {"source_name": "unregistered"},
        {"site_id": 2, "site_code": "A.1", "site_name": "#1\r"},
        {"variable_id": 2, "variable_code": "Flow_cms"},
        {"variable_id": 2, "variable_code": "Flow_cms", "source_name": "south"},
        {"variable_id": 3, "variable_code": "WTemp", "variable_units_id": 2},
        {"variable_id": 4, "variable_code": "AirT_avg"},
        {
            "variable_id": 4,
            "variable_code": "stale code",
            "site_id": 3,
            "site_code": " B ",
        },
        {"variable_id": 5, "variable_code": "pH*µ~ +"},
        {"quality_control_level_id": 1},
        {"quality_control_level_id": 2},
        {"quality_control_level_id": 3},
        {
            "site_id": 4,
            "site_code": "exact",
            "value_count": 1,
            "begin_date_time": None,
            "end_date_time": None,
        },
        *[
            {column: None}
            for column in (
                "site_code",
                "site_id",
                "variable_id",
                "method_id",
                "value_count",
            )
        ],
        *[
            {column: 99}
            for column in (
                "variable_units_id",
                "time_units_id",
                "quality_control_level_id",
            )
        ],
        {"value_count": 0},
    ]
    return [
        base_row | override | {"series_no": i} for i, override in enumerate(overrides)
    ]


def _make_odm1_values(rng: random.Random) -> list:
    rows = [(0, "north", 4, 1, 1, 1, 0, 1.0, None, -7.0)]
    for source in ("north", "south", "unregistered"):
        value_ids = itertools.count(1)
        for site_id, variable_id, qc_level in [
            (1, 1, 0),
            (1, 2, 0),
            (1, 3, 0),
            (1, 1, 1),
            (1, 1, 3),
            (2, 1, 0),
            (3, 4, 0),
        ]:
            timestamps = (
                [START + step * HOUR for step in range(70)]
                + EDGE_CASE_TIMESTAMPS * 2
                + [None, datetime(2024, 1, 31, 23)]
            )
            for ts in (
                rng.sample(timestamps, 25)
                if qc_level
                else timestamps + rng.sample(timestamps, 10)
            ):
                reading = rng.choice(
                    [None, NAN, INF, -9999.0, 0.0, 1.5, 1.5] + [rng.uniform(1, 2)] * 40
                )
                utc_offset = rng.choice(
                    [None, NAN, INF, 25.0, -6.0, 5.7583] + [-7.0] * 60
                )
                rows.append(
                    (
                        next(value_ids),
                        source,
                        site_id,
                        variable_id,
                        1,
                        1,
                        qc_level,
                        reading,
                        ts,
                        utc_offset,
                    )
                )
    return rows + rng.sample(rows, 100)


def _make_odm2_results() -> list:
    base_row = {
        "sampling_feature_id": 1,
        "action_id": 1,
        "variable_id": 1,
        "units_id": 1,
        "processing_level_id": 1,
        "value_count": 3,
        "is_time_series": True,
        "intended_time_spacing": 15.0,
        "intended_time_spacing_units_id": 2,
    }
    overrides = [
        {"result_uuid": "AB-1"},
        {"result_uuid": "ab-1", "value_count": 0, "intended_time_spacing": NAN},
        {
            "intended_time_spacing": 2.5,
            "intended_time_spacing_units_id": 3,
            "processing_level_id": 2,
        },
        {"intended_time_spacing_units_id": None, "sampling_feature_id": 2},
        {"is_time_series": False, "intended_time_spacing": INF},
        {"value_count": None, "intended_time_spacing": 0.001},
        *[
            {column: 99}
            for column in (
                "variable_id",
                "sampling_feature_id",
                "units_id",
                "processing_level_id",
            )
        ],
        *[{"action_id": action_id} for action_id in (2, 3, 8)],
        {"result_id": 20},
        {"result_id": 21},
    ]
    return [
        base_row | {"result_id": i, "result_uuid": f"ab-{i}"} | override
        for i, override in enumerate(overrides, 1)
    ]


def _make_odm2_values(rng: random.Random) -> list:
    timestamps = (
        [START + step * 1.5 * HOUR for step in range(60)]
        + EDGE_CASE_TIMESTAMPS * 3
        + [None]
    )
    rows = [(20, "1", None, -7, 1), (4, "2", FAR_FUTURE, -7, 2)]
    for result_id in [1, 2, 3, 4] * 60 + list(range(5, 14)) + [77]:
        value_text = rng.choice(
            EDGE_CASE_NUMBERS + INVALID_NUMBERS + [f"{rng.random():.3f}"] * 20
        )
        utc_offset = rng.choice([None, 25, -6, -6] + [-7] * 12)
        rows.append(
            (
                result_id,
                value_text,
                rng.choice(timestamps),
                utc_offset,
                rng.choice([1, 2, 5]),
            )
        )
    latest_ts = START + 100 * HOUR
    rows += [
        (3, "1", latest_ts.replace(microsecond=micros), -7, export)
        for micros, export in [(9, 5), (9, 1), (2, 2)]
    ]
    return [(value_id, *row) for value_id, row in enumerate(rows)]


def _make_feed_series() -> list:
    base_row = {
        "source_data_service_id": 4,
        "network": "Gauges",
        "site_code": " 07 ",
        "site_name": "OAK RUN, ZZ ",
        "latitude": 40.004,
        "longitude": -111.0,
        "variable_code": "91",
        "variable_name": "Discharge",
        "variable_units_abbreviation": "",
        "source_organization": "USGS",
        "is_active": 1,
        "source_url": f"  {GAUGE_URL_TEMPLATE.format(1)} ",
        "date_last_updated": DST_GAP_TIME,
        "no_data_value": -999999.0,
    }
    urls = [
        "https://g.example/?xstatCd=1&parameterCd=a%20b&parameterCd=2&startDT=2024-02-29T10:00&startDT=2020-01-01",
        "https://g.example/?parameterCd=1&statCd=&startDT=2023-02-29&startDT=2024-01-01",
        "https://g.example/statCd=1?startDT=2024-04-01&parameterCd=2\t",
        "https://g.example/?startDT=2024-04-02&parameterCd=3#&statCd=9",
        "https://g.example/?nothing",
        None,
    ]
    overrides = [
        {},
        {},
        {
            "source_url": GAUGE_URL_TEMPLATE.format(2),
            "is_active": 0,
            "latitude": 40.006,
        },
        {"site_name": " A\t\x0b B\u00a0*~", "site_code": "06", "variable_name": ""},
        {"site_name": None, "site_code": None, "is_active": None},
        {
            "source_organization": "usgs",
            "site_name": "Other",
            "latitude": 0.0,
            "longitude": -179.9995,
        },
        {
            "site_code": "pole",
            "site_name": "Pole",
            "latitude": 89.999,
            "longitude": -160.0,
        },
        {"site_code": "nowhere", "latitude": NAN},
        *[{"source_url": url} for url in urls],
        *[
            {"site_name": f"Gauge {i}", "source_url": GAUGE_URL_TEMPLATE.format(i)}
            for i in range(3, 20)
        ],
    ]
    return [base_row | override for override in overrides]


def _make_responses() -> list:
    noon = "2024-03-10T12:00:00"
    points = [
        value("2024-03-10T02:30:00.000-03:30", " 1.5 "),
        value(None, ""),
        value("2024-03-11", "Ice"),
        value(f"{noon}.000", "-999999"),
        value(f"{noon}+05:45", "&#50;"),
        value("2024-03-01T00:00:00Z", " "),
    ]
    valid_xml = make_feed_document(*points)
    invalid_timestamps = [
        "",
        "2023-02-29",
        "2024-03-10T24:00:00",
        "2024-03-10T12:00:60",
        "2024-03-10 12:00:00",
        "2024-3-1",
    ]
    feed_responses = [
        (1, 200, valid_xml),
        (1, None, valid_xml),
        (
            1,
            200,
            make_feed_document(value(noon, "2.0"), value("2024-03-10T02:30:00", "7")),
        ),
        (2, 503, "Try later"),
        (
            2,
            200,
            make_feed_document(
                value(noon, "3"), more=f"<values>{value(noon, '')}</values>"
            ),
        ),
        (3, 200, valid_xml),
        (3, 206, valid_xml),
        (4, 200, make_feed_document(value(noon, "Dry"))),
        (5, 200, make_feed_document(value("2020-01-01", "1"))),
        (6, 200, make_feed_document(*points, sentinel="<noDataValue/>")),
        (7, 200, make_feed_document(*points, value("never", ""))),
        (8, 200, make_feed_document(value(None, "1"))),
        *[
            (9, 200, make_feed_document(*points, value(ts, "1")))
            for ts in invalid_timestamps
        ],
        *[
            (10, 200, body)
            for body in (
                None,
                "",
                " ",
                valid_xml[:-1],
                valid_xml[:200],
                valid_xml + "junk",
                valid_xml + valid_xml,
                "<a/><a/>",
            )
        ],
        *[
            (11, 200, body)
            for body in (
                "<a b='/>'/> ",
                "<!DOCTYPE html><html><p>Hi</p></html>",
                f"<a>{valid_xml}</a>",
            )
        ],
        (
            12,
            200,
            "<r><timeSeries><variable><noDataValue> </noDataValue></variable></timeSeries><timeSeries/></r>",
        ),
        (13, 200, f"\ufeff{valid_xml}\n<!-- </end> -->"),
        (99, 200, valid_xml),
    ]
    offset_points = [
        value(noon, "1", "-07:00"),
        value(noon, "<![CDATA[2]]><!-- -->5", ""),
        value("2024-03-08", "&lt;1", "7"),
    ]
    catalog = f"<seriesCatalog>{make_series_element() * 2}<series/>{make_series_element(' ', '')}</seriesCatalog>"
    two_site_codes = '<siteCode siteID="">B</siteCode><siteCode siteID="2">C</siteCode>'
    sites = [
        site(),
        site(),
        site(" Mill &amp; Weir "),
        site(code=""),
        site(code=two_site_codes),
        "<site/>",
        site(""),
    ]
    non_feed_responses = [
        ("values", make_values_document(*offset_points)),
        ("values", make_values_document(value("2024-03-08T01:00:00", "4", "+01:00"))),
        (
            "values",
            make_values_document(*offset_points, site="<siteCode>A-1</siteCode>"),
        ),
        ("values", make_values_document(*offset_points, value(noon, "3"))),
        ("values", make_values_document()),
        ("values", make_values_document(*offset_points)[:-30]),
        ("sites", make_sites_document(*sites)),
        ("sites", make_sites_document(*sites, root="otherResponse")),
        ("sites", make_sites_document(*sites)[:-3]),
        (
            "site_info",
            make_sites_document(site(more=catalog * 2), site("Second", more=catalog)),
        ),
        (
            "site_info",
            make_sites_document(
                site(code="<siteCode>Z</siteCode>", more=catalog), root="otherResponse"
            ),
        ),
        ("site_info", make_sites_document(site(), site(more=catalog))),
    ]
    rows = [
        (
            "feed",
            GAUGE_URL_TEMPLATE.format(gauge),
            status,
            body,
            "" if status == 503 else None,
        )
        for gauge, status, body in feed_responses
    ]
    rows += [
        (request_type, GAUGE_URL_TEMPLATE.format(1), 200, body)
        for request_type, body in non_feed_responses
    ]
    rows += [
        (request_type, "https://data.example", 404, body)
        for request_type, body in non_feed_responses[::3]
    ]
    return [
        (response_id, START - response_id * HOUR, *row)
        for response_id, row in enumerate(rows + _make_service_responses(), 1)
    ]


def _make_service_responses() -> list:
    """Build responses for a service whose first site yields four requests, two returning the same series and timestamp."""
    service_url = "https://north.example/wof"
    noon = "2024-03-10T12:00:00"
    sites = [
        site(code=f'<siteCode siteID="{site_id}">N</siteCode>')
        for site_id in (1, 1, 2, 3)
    ]
    series_xml = "".join(
        make_series_element(method=f'<method methodID="{method_id}"/>')
        for method_id in ("9", "10", "7", "8", "")
    )
    catalog = f"<seriesCatalog>{series_xml}</seriesCatalog>"
    values_url = f"{service_url}/datavalues?site=1&variable=01&method="
    responses = [
        ("sites", f"{service_url}/sites", make_sites_document(*sites)),
        ("sites", "no slash", make_sites_document(*sites)),
        (
            "site_info",
            f"{service_url}/siteinfo?site=1",
            make_sites_document(site(more=catalog)),
        ),
        ("site_info", f"{service_url}/siteinfo?site=2", make_sites_document(site())),
        (
            "values",
            f"{values_url}9",
            make_values_document(
                value(noon, "9", "-07:00"), value("2024-03-09", "Ice", "-07:00")
            ),
        ),
        (
            "values",
            f"{values_url}10",
            make_values_document(value(noon, "10", ""), value("2024-03-09", "10", "")),
        ),
        (
            "values",
            f"{values_url}7",
            make_values_document(value(noon, "<![CDATA[ ]]>", ""), site=""),
        ),
    ]
    return [(request_type, url, 200, body) for request_type, url, body in responses]


def _make_slice_responses() -> list:
    """Build monthly responses with out-of-range points for two gauges. The second's latest March response is a failure."""
    points_by_month = {
        ("2024-01-30", "2024-01-31"): [
            value("2024-01-29", "1"),
            value("2024-02-01", "2"),
        ],
        ("2024-02-01", "2024-02-29"): [
            value("2024-02-01", "3"),
            value("2024-02-01", "4"),
            value("2024-03-01", "5"),
        ],
        ("2024-03-01", "2024-03-31"): [],
        ("2024-04-01", "2024-04-01"): [
            value("2024-02-29T23:59:59", "6"),
            value("2024-04-01", "7"),
        ],
    }
    rows = [
        (
            f"{GAUGE_URL_TEMPLATE.format(gauge).replace('2024-01-30', start_date)}&endDT={end_date}",
            200,
            make_feed_document(*points),
        )
        for gauge in (3, 4)
        for (start_date, end_date), points in reversed(points_by_month.items())
    ]
    return [
        (response_id, START, "feed", *row)
        for response_id, row in enumerate([*rows, (rows[5][0], None, None)])
    ]


def _make_stored_points(rng: random.Random) -> list:
    points = {}
    for series_id in (
        "wof_A_1_Stage_m_0_1_1",
        "wof_A_1_Flow_cms_0_1_1",
        "wof_A_1_WTemp_0_1_1",
        "uuid_ab_1",
    ):
        for ts in [START + step * HOUR for step in range(50)] + [
            DST_GAP_TIME,
            datetime(2023, 11, 5),
        ]:
            reading = rng.choice(
                [NAN, -INF, -9999.0, -999999.0] + [rng.uniform(1, 2)] * 50
            )
            points[series_id, ts] = (reading, rng.choice([None, -7.0, -7.0]))
    for step in range(45):
        points["wof_A_1_AirT_avg_0_1_1", START + step * HOUR] = (0.1, -7.0)

    ts, level = datetime(1969, 12, 20), 0.0
    for step in range(700):
        ts += rng.choice(
            [
                timedelta(microseconds=1),
                HOUR / 2,
                HOUR / 2,
                HOUR,
                HOUR,
                6 * HOUR,
                7 * HOUR,
            ]
        )
        if not 200 <= step < 330 and rng.random() < 0.6:
            level = round(rng.gauss(0, 1) * rng.choice([1] * 8 + [5, 50]), 1)
        points["long", ts.replace(microsecond=0) if step % 2 else ts] = (level, None)

    extra_keys = [
        ("long", FAR_FUTURE),
        ("uuid_ab_4", FAR_FUTURE),
        ("uuid_ab_3", datetime(2020, 1, 1)),
        ("wof_A-1_Stage.m_L0_1_1", START),
        ("wof_A-1_Stage.m_L0_1_1", DST_AMBIGUOUS_TIME),
        ("wof_A.1_Stage.m_L0_1_1", DST_AMBIGUOUS_TIME),
        ("wof_A-1_Stage.m_L1_1_1", START),
        ("usgs_OAK_20RUN_2C_20ZZ_20_91_4_00091", DST_GAP_TIME),
        ("usgs_Gauge_205_91_4_00091", datetime(2024, 3, 25)),
        ("usgs_Gauge_206_91_4_00091", datetime(2024, 4, 1)),
        ("usgs_Gauge_207_91_4_00091", FAR_FUTURE),
    ]
    points |= {key: (float(i), -7.0) for i, key in enumerate(extra_keys)}
    return [(*key, *point) for key, point in points.items()]
