"""Filter pages by URL against allowlists and blocklists of any size, without shuffling pages."""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    flatten,
    instr,
    length,
    lit,
    regexp_extract,
    struct,
    substr,
    substring_index,
    transform,
    translate,
)

from twoarm.frames import iter_sorted_rows, named
from twoarm.functions.literals import array_literal
from twoarm.llm.bloom_cascade import MAX_CASCADE_BYTES, filter_listed_keys
from twoarm.scratch import materialize

# Keywords that flag a domain name as advertising, gambling, adult content or spam.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def build_domain_blocklist(
    pages: DataFrame, keywords: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Build a blocklist (``host``, ``path``) of the page domains that match any of ``keywords``."""
    keyword_pattern = "|".join(map(re.escape, keywords))
    pattern = rf"(?:^|\.)((?:[^.]*-)?(?:{keyword_pattern})(?:-[^.]*)?\..+)"
    domains = pages.select(
        regexp_extract(url_host(col("url")), pattern, 1).alias("host")
    )
    return domains.filter("host <> ''").distinct().withColumn("path", lit(""))


def build_folder_blocklist(
    pages: DataFrame, keywords: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Build a blocklist (``host``, ``path``) of the page folders that match any of ``keywords``."""
    keyword_pattern = "|".join(map(re.escape, keywords))
    pattern = rf"(?s)^(.*?[/-](?:{keyword_pattern})(?:-[^/]*)?/)"
    folder = regexp_extract(url_path(col("url")), pattern, 1).alias("path")
    return (
        pages.select(url_host(col("url")).alias("host"), folder)
        .filter("path <> ''")
        .distinct()
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each page (``page_id``, ``url``).

    An entry in ``rules`` (``host``, ``path``, ``verdict``) or ``blocklist`` (``host``, ``path``)
    matches pages on its host and all subdomains whose path starts with the entry's path. The
    longest matching rule wins, with ties broken by the longer host, then by ``block``. If no rule
    matches, a page is blocked when it matches a blocklist entry, returned as ``listed_as``.

    Each page is expanded to its host suffixes, and a Bloom filter cascade over those keys finds
    exactly which have entries. Only the matches are expanded to path prefixes for a second
    cascade. This avoids any join against the pages and stays cheap even for diverse lists.

    A null URL, or one without ``://``, has an empty host and path and is allowed. A null entry path
    is treated as empty. Entries without a host, with a path that does not start with ``/`` or with
    a verdict other than ``allow`` or ``block`` are ignored. Duplicate pages get the same verdict,
    long URLs are not truncated, other columns are ignored, and any input may be empty.
    """
    entries = materialize(_entries(rules, blocklist))
    url = col("url")
    parsed = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    host_keys = entries.selectExpr("concat(kind, ' ', host) AS key")
    host_path_keys = entries.selectExpr("concat(kind, ' ', host, path) AS key")
    host_matches = filter_listed_keys(
        parsed.withColumn("keys", _host_join_keys(entries)), host_keys, max_bytes
    )
    candidates = materialize(host_matches).withColumn(
        "keys", _host_path_join_keys(entries)
    )
    matches = filter_listed_keys(candidates, host_path_keys, max_bytes).withColumn(
        "found", transform("keys", _ranked)
    )
    best_match_cols = named(
        best="array_max(filter(found, entry -> entry.kind <> 'listed'))",
        listed_as="array_max(filter(found, entry -> entry.kind = 'listed')).name",
    )
    return matches.select("*", *best_match_cols).selectExpr(
        *parsed.columns,
        "best.name AS rule",
        "coalesce(best.kind, if(listed_as IS NULL, 'allow', 'block')) AS verdict",
        "listed_as",
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _entries(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    valid_rules = rules.filter("verdict IN ('allow', 'block')")
    return (
        valid_rules.selectExpr("verdict AS kind", "host", "path")
        .union(blocklist.selectExpr("'listed'", "host", "path"))
        .withColumns(
            {"host": _ascii_lower(col("host")), "path": coalesce("path", lit(""))}
        )
        .filter("host <> '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/')")
    )


def _sizes_by_kind(entries: DataFrame, size_expr: str) -> dict[str, str]:
    """Return a SQL array of distinct sizes per entry kind. The longest entry bounds their count."""
    sizes_by_kind = {"allow": [], "block": [], "listed": []}
    for kind, size in iter_sorted_rows(
        entries.selectExpr("kind", f"{size_expr} AS size").distinct()
    ):
        sizes_by_kind[kind].append(size)
    return {kind: array_literal(sizes, "int") for kind, sizes in sizes_by_kind.items()}


def _host_join_keys(entries: DataFrame) -> Column:
    """Build a page's host suffix keys, one per entry kind and applicable label count."""
    label_count_expr = "length(host) - length(replace(host, '.')) + 1"
    key_exprs = (
        f"""transform(filter({sizes}, n -> n <= {label_count_expr}),
            n -> '{kind} ' || substring_index(host, '.', -n))"""
        for kind, sizes in _sizes_by_kind(entries, label_count_expr).items()
    )
    return expr(f"concat({', '.join(key_exprs)})")


def _host_path_join_keys(entries: DataFrame) -> Column:
    """Extend a page's ``keys`` with path prefixes, one per path length in entries of that kind."""
    sizes_by_kind = _sizes_by_kind(entries, "length(path)")
    cases = " ".join(
        f"WHEN '{kind}' THEN {sizes}" for kind, sizes in sizes_by_kind.items()
    )
    lengths_expr = (
        f"filter(CASE substring_index(key, ' ', 1) {cases} END, n -> n <= length(path))"
    )
    keys_expr = (
        f"transform(keys, key -> transform({lengths_expr}, n -> key || left(path, n)))"
    )
    return flatten(expr(keys_expr))


def _ranked(key: Column) -> Column:
    """Parse a key into a struct that sorts by rule precedence."""
    name = substr(key, instr(key, " ") + 1)
    return struct(
        length(name).alias("length"),
        length(substring_index(name, "/", 1)).alias("host_length"),
        substring_index(key, " ", 1).alias("kind"),
        name.alias("name"),
    )
