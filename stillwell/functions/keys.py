"""Storage keys for series. A key is null if any of its components is null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_replace,
    replace,
    rtrim,
    translate,
    trim,
    url_encode,
)

from stillwell.functions.text import fill_template
from stillwell.functions.urls import get_query_param

_WOF_TEMPLATE = (
    "wof_{site_code}_{variable_code}_{quality_control_level_id}_{source_id}_{method_id}"
)
_WOF_KEY_FIELDS = (
    "site_code",
    "variable_code",
    "quality_control_level_id",
    "source_id",
    "method_id",
)


def encode_key(text: Column) -> Column:
    """Encode ``text`` using only ASCII letters, digits and underscores.

    ``.`` and ``-`` become ``_``. Any other character becomes ``_`` and two hex digits for each of its UTF-8
    bytes. Collisions are therefore possible: ``a-b``, ``a.b`` and ``a_b`` all produce the same key.
    """
    form_encoded = url_encode(text)
    percent_encoded = replace(
        replace(form_encoded, lit("+"), lit("%20")), lit("*"), lit("%2A")
    )
    return translate(percent_encoded, "%.-", "___")


def raw_wof_key(**overrides: Column) -> Column:
    """Build the unencoded key of an ODM1 or WaterML series. Each field defaults to the column of the same name."""
    return fill_template(
        _WOF_TEMPLATE, **({name: col(name) for name in _WOF_KEY_FIELDS} | overrides)
    )


def wof_key(**overrides: Column) -> Column:
    """Build the storage key of an ODM1 or WaterML series by encoding its :func:`raw_wof_key`."""
    return encode_key(raw_wof_key(**overrides))


def uuid_key(result_uuid: Column) -> Column:
    """Build the storage key of an ODM2 result."""
    return fill_template("uuid_{uuid}", uuid=translate(lower(result_uuid), "-", "_"))


def gauge_key(
    site_name: Column, variable_code: Column, service_id: Column, source_url: Column
) -> Column:
    """Build the storage key of an external gauge series.

    Whitespace is collapsed only after the fields are concatenated, so a padded site name leaves one space in the key.
    Existing stores already use this key format for their gauge points.
    """
    url = trim(source_url)
    raw_key = fill_template(
        "usgs_{site}_{variable}_{service}_{parameter}",
        site=site_name,
        variable=variable_code,
        service=service_id,
        parameter=coalesce(
            get_query_param(url, "statCd"), get_query_param(url, "parameterCd")
        ),
    )
    return encode_key(rtrim(regexp_replace(raw_key, r"\s+", " ")))
