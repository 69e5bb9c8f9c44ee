"""Filter pages using host and path allow/block rules, scaling to rule lists of any size.

Reversing a host's labels turns domain matching into prefix matching: `com.example.www.` starts with
`com.example.`. One prefix sweep finds each page's matching rule domains, and a second finds the longest matching
path prefix within each of those domains.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierbook.llm.columns import ascii_lower, let, pack_rows
from tierbook.llm.prefix_sweep import with_prefix_stack
from tierbook.operators.joins import lookup_join, union_all
from tierbook.operators.staging import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of `(verdict, host, path)` rules. Prefer a table for long lists."""
    rules_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.range(1).select(
        F.inline(
            rules_array.cast("array<struct<verdict string, host string, path string>>")
        )
    )


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key() -> Column:
    """Build a key from `domain` and `path`. Hosts contain no slashes, so prefixes never match across domains."""
    return F.concat("domain", F.lit("/"), "path")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by `domain` and `path`, storing each as a `value` that sorts higher with precedence."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule_name = F.concat(host, path)
    value = F.struct(
        F.length(rule_name).alias("length"),
        F.length(host).alias("host_length"),
        "verdict",
        rule_name.alias("rule"),
    )
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    keyed_rules = valid_rules.select(
        _host_key(host).alias("domain"), path.alias("path"), value.alias("value")
    )
    return materialize(
        keyed_rules.groupBy("domain", "path").agg(F.max("value").alias("value")),
        "url-rules",
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    """Extract each URL's host and path and add a `serial` row ID, materialized to stay stable after executor loss."""
    url = F.coalesce("url", F.lit(""))
    page = F.struct(
        "page_id",
        "url",
        let(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), ascii_lower).alias(
            "host"
        ),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    return materialize(
        pages.select(
            F.monotonically_increasing_id().alias("serial"), F.inline(F.array(page))
        ),
        "urls",
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, `rule` and `verdict` for each row of `pages`, including duplicates.

    A rule `(verdict, host, path)` matches URLs on its host or any subdomain (ASCII case-insensitive) whose path
    starts with the rule's path. The longest rule takes precedence; ties go to the longer host, then to a block rule.
    A rule with no path matches every path, and rules with no host or an unknown verdict are ignored. Unmatched pages
    get `default`. The host is everything between the first `://` and the path, including any port. A URL that is null
    or has no `://` has an empty host and path. A null `page_id` is preserved, URLs are not truncated, empty input
    returns no rows, and extra columns are ignored.
    """
    rules = _normalize_rules(rules)
    urls = _parse_urls(pages)
    domains = rules.select(
        F.col("domain").alias("prefix"), F.col("domain").alias("value")
    ).distinct()
    url_domains = materialize(
        with_prefix_stack(urls, _host_key(F.col("host")), F.col("serial"), domains),
        "url-domains",
    )
    domain_matches = url_domains.select(
        *urls.columns, F.explode("stack").alias("domain")
    )
    best_matches = (
        with_prefix_stack(
            domain_matches,
            _path_key(),
            F.col("serial"),
            rules.select(_path_key().alias("prefix"), "value"),
        )
        .groupBy(*urls.columns)
        .agg(F.max(F.try_element_at("stack", F.lit(-1))).alias("winner"))
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    classified = union_all([best_matches, url_domains.filter(F.size("stack") == 0)])
    return classified.select("page_id", "url", "host", "path", "winner.rule", verdict)


def drop_blocked_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows of `pages` that `classify_urls` allows."""
    blocked = (
        classify_urls(pages, rules, default)
        .filter(F.col("verdict") == BLOCK)
        .select("page_id", "url")
        .distinct()
    )
    rows = pack_rows(pages, "page_id", "url")
    return lookup_join(
        rows, blocked, ["page_id", "url"], "left_anti", match_nulls=True
    ).select("row.*")
