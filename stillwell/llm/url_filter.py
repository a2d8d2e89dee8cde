"""URL-based page filtering: a small set of policy rules, then a block list of any size behind a Bloom filter."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from stillwell.llm.bloom import MAX_BLOCKS, BloomLookup
from stillwell.llm.columns import WHITE_SPACE
from stillwell.llm.staging import stage

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LENIENT_URL_PATTERN = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
)

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER = r"(?i)^(?:utm_[a-z]+|gclid|fbclid|msclkid)(?:=|$)"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block rule for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Removes the scheme, user info, ``www.``, default port, fragment, tracking parameters and trailing or repeated
    slashes. Lowercases the host and sorts the remaining query parameters.
    """
    host, path, query = (
        regexp_extract(btrim(url, lit(WHITE_SPACE)), _LENIENT_URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    host = regexp_replace(_lower_ascii(host), r"^www\.|\.?(?::(?:80|443)?)?$", "")
    path = regexp_replace(path, r"/\.?(?=/|$)", "")
    query_params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return concat(nullif(host, lit("")), concat_ws("?", path, query))


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Classify each page as allowed or blocked.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked when
    its :func:`canonical_url` equals that of a ``url`` in ``block_list``. A blocked Bloom filter built from the list
    rules out most pages map-side; only possible matches go through an exact hash join.

    A URL that is null or lacks ``://`` has an empty host and path, so it matches no rule. Block list entries are
    deduplicated, and those without a host are ignored. Each page produces one row, including duplicate pages and pages
    with a null id. Other columns are ignored, and an empty list blocks nothing.

    Returns:
        ``page_id``, ``host`` (ASCII-lowercased), ``path``, ``rule`` (the applied rule, or null), ``verdict``,
        ``canonical_url`` and ``listed``.
    """
    canonical = canonical_url(col("url")).alias("canonical_url")
    blocked_urls = stage(
        block_list.select(canonical, lit(True).alias("listed")).distinct()
    ).dropna()
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", _lower_ascii(host).alias("host"), path.alias("path"), canonical
    )
    joined = BloomLookup(blocked_urls, ["canonical_url"], max_blocks).left_join(parsed)

    is_listed = col("listed").isNotNull()
    return joined.withColumn("rule", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", when(is_listed, "block").otherwise("allow")).alias(
            "verdict"
        ),
        "canonical_url",
        is_listed.alias("listed"),
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    rule_matches = [
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    ]
    return coalesce(*rule_matches, lit(None).cast("struct<name:string,verdict:string>"))


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
