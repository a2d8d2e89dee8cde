"""Read and edit query parameters in raw URLs.

Manually maintained URLs contain spaces and other characters that ``parse_url`` rejects, and values must not be decoded.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, regexp_extract, when


def _query_param_pattern(name: str) -> str:
    """Build a regex with three groups: the URL before the first value of ``name``, that value, and the rest."""
    return rf"(?s)\A([^?#]*+\?(?:[^#]*?&)??{re.escape(name)}=)([^&#]*+)(.*)"


def get_query_param(url: Column, name: str) -> Column:
    """Return the first value of a query parameter, even if empty, or null if the parameter is absent."""
    pattern = _query_param_pattern(name)
    return when(url.rlike(pattern), regexp_extract(url, pattern, 2))


def replace_query_param(url: Column, name: str, value: Column) -> Column:
    """Replace the first value of a query parameter. URLs without the parameter are returned unchanged."""
    pattern = _query_param_pattern(name)
    updated_url = concat(
        regexp_extract(url, pattern, 1), value, regexp_extract(url, pattern, 3)
    )
    return when(url.rlike(pattern), updated_url).otherwise(url)
