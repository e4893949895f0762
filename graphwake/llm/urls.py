"""Classify URLs against rules and a blocklist, using only built-in DataFrame functions."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.llm.bloom import BlockedBloomFilter
from graphwake.llm.frames import checkpoint_result, join_lookup, unique_column_name
from graphwake.operators.frames import with_columns_evaluated_once

ALLOW, BLOCK = "allow", "block"

# Tracking query parameters, which identify the traffic source rather than the page.
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid|msclkid|ref)(=|$)"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the host, from the first '://' up to '/', '?', '#' or the end, with A-Z lowercased. Empty if absent."""
    return _null_to_empty(
        F.translate(
            F.regexp_extract(url, r"://([^/?#]*)", 1),
            string.ascii_uppercase,
            string.ascii_lowercase,
        )
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from after the host up to '?', '#' or the end. Empty if absent."""
    return _null_to_empty(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1))


def canonical_url(url: Column) -> Column:
    """Normalize a URL so that variants of the same page compare equal. Return null if it has no host.

    Removes the scheme, user info, default port, leading 'www.', repeated and trailing slashes, index page, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = F.regexp_replace(
        F.regexp_replace(extract_path(url), "/{2,}", "/"), r"/(index\.html?)?$", ""
    )
    params = F.split(F.regexp_extract(url, r"://[^?#]*(?:\?([^#]*))?", 1), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN)
    )
    query = F.regexp_replace(
        F.array_join(F.array_sort(filtered_params), "&"), r"(?s)^(?=.)", "?"
    )
    return F.when(extract_host(url) != "", F.concat(host, path, query))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_column: str = "url",
    bits_per_url: float = 16,
) -> DataFrame:
    """Add host, path, canonical_url, listed, rule and verdict columns to every page.

    The longest matching rule determines the verdict, with block rules winning ties. If no rule matches, a page is
    blocked when its canonical URL matches that of a blocklist ``url``. A Bloom filter of the blocklist rules out most
    pages map-side. Only candidate matches are shuffled, into an exact hash join that eliminates false positives.

    A URL that is null or lacks '://' has an empty host and path and is allowed. Duplicate pages are each classified.
    Duplicate and null blocklist entries have no effect, and an empty blocklist blocks nothing. Existing columns with
    the same names as the output columns are replaced; all others are preserved.
    """
    blocked_keys_df = with_columns_evaluated_once(
        blocklist.select(F.col("url").cast("string")), key=canonical_url(F.col("url"))
    )
    blocked_keys_df = checkpoint_result(
        blocked_keys_df.select("key").dropna().distinct()
    )

    url = F.col(url_column).cast("string")
    key_col = unique_column_name(pages, "key")
    candidate_col = unique_column_name(pages, "is_possible")
    keyed_df = with_columns_evaluated_once(pages, **{key_col: canonical_url(url)})
    probed_df = BlockedBloomFilter.of(
        blocked_keys_df, F.col("key"), bits_per_url
    ).probed(keyed_df, F.col(key_col), candidate_col)
    joined_df, match_col = join_lookup(
        probed_df.filter(F.col(candidate_col)),
        F.col(key_col),
        blocked_keys_df.hint("shuffle_hash"),
    )
    result_df = joined_df.unionByName(
        probed_df.filter(~F.col(candidate_col)), allowMissingColumns=True
    )

    derived_cols = {
        "host": extract_host(url),
        "path": extract_path(url),
        "canonical_url": F.col(key_col),
        "listed": F.isnotnull(match_col),
    }
    rule = _longest_matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(
        rule["verdict"], F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    )
    result_df = result_df.withColumns(derived_cols).drop(
        key_col, candidate_col, match_col
    )
    return result_df.withColumns({"rule": rule["name"], "verdict": verdict})


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        matched_rule = matched_rule.when(
            is_match,
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
    return matched_rule


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))
