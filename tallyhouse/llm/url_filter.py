"""URL blocklist filtering that follows redirects and canonical links, using only Spark expressions.

Rules allow or block the addresses they match. Addresses connected by a redirect or canonical link
are aliases of each other, and a block propagates to all aliases that have no matching rule.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import literal
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.side_tables import broadcast_if_small
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.storage import materialize

_URL_PARTS_PATTERN = literal(r"://([^/?#]*)([^?#]*)([^#]*)")
# Comments and scripts are matched only to skip any tags inside them.
_HEAD_TAGS_PATTERN = literal(
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _extract_url_part(url: str, group_index: int) -> str:
    return f"coalesce(regexp_extract({url}, {_URL_PARTS_PATTERN}, {group_index}), '')"


def _location(url: str) -> str:
    """Build SQL parsing a URL into ``host``, ``path`` and ``address`` (no scheme or fragment)."""
    host = _ascii_lower(_extract_url_part(url, 1))
    path = _extract_url_part(url, 2)
    address = f"concat(nullif({host}, ''), if({path} = '', '/', {path}), {_extract_url_part(url, 3)})"
    return f"struct({host} AS host, {path} AS path, {address} AS address)"


def _extract_attribute(tag: str, name: str) -> str:
    pattern = literal(rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""")
    trim_chars = literal(string.whitespace + "\"'")
    return f"btrim(regexp_extract({tag}, {pattern}, 1), {trim_chars})"


def _extract_alias_hrefs(html: str) -> str:
    """Build SQL extracting the unresolved targets of canonical links and meta refresh redirects."""
    refresh_pattern = literal(r"""(?is)^[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)""")
    target = f"""CASE
        WHEN tag ILIKE 'link%' AND {_extract_attribute("tag", "rel")} RLIKE '(?i)(^| )canonical( |$)'
            THEN {_extract_attribute("tag", "href")}
        WHEN tag ILIKE 'meta%' AND {_extract_attribute("tag", "http-equiv")} ILIKE 'refresh'
            THEN regexp_extract({_extract_attribute("tag", "content")}, {refresh_pattern}, 1) END"""
    tags = f"regexp_extract_all({html}, {_HEAD_TAGS_PATTERN}, 1)"
    return f"filter(transform({tags}, tag -> replace({target}, '&amp;', '&')), href -> href != '')"


def _remove_dot_segments(path: str) -> str:
    segments = f"""aggregate(
        split(regexp_replace(substr({path}, 2), '(^|/)([.][.]?)$', '$1$2/'), '/'),
        CAST(array() AS array<string>),
        (kept, part) -> CASE part WHEN '.' THEN kept
            WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 0))
            ELSE array_append(kept, part) END)"""
    return f"concat('/', array_join({segments}, '/'))"


def _resolve_href(href: str, base: str) -> str:
    """Build SQL resolving ``href`` against ``base``; null for fragment-only and non-web links."""
    path = f"regexp_extract({href}, '^[^?#]*', 0)"
    base_dir = f"coalesce(nullif(regexp_extract({base}.path, '(?s)^.*/', 0), ''), '/')"
    merged_path = f"""CASE WHEN {path} = '' THEN {base}.path WHEN startswith({href}, '/') THEN {path}
        ELSE concat({base_dir}, {path}) END"""
    return f"""CASE
        WHEN {href} RLIKE '(?i)^[a-z][a-z0-9+.-]*://' THEN {href}
        WHEN {href} RLIKE '(?i)^(#|[a-z][a-z0-9+.-]*:)' THEN NULL
        WHEN startswith({href}, '//') THEN concat(':', {href})
        ELSE concat('://', {base}.host, {_remove_dot_segments(merged_path)},
            substr({href}, length({path}) + 1)) END"""


def _match_most_specific_rules(locations: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(host, path, rule, allowed)`` for each host and path that matches a rule."""
    valid_rules = broadcast_if_small(
        rules.where("host != '' AND verdict IN ('allow', 'block')")
        .selectExpr(
            f"{_ascii_lower('host')} AS domain",
            "coalesce(path, '') AS prefix",
            "verdict = 'allow' AS allowed",
        )
        .distinct()
    )
    max_labels = valid_rules.selectExpr(
        "coalesce(max(size(split(domain, '[.]'))), 1)"
    ).first()[0]
    domains = (
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )
    candidates = locations.selectExpr(
        "host", "path", f"explode(array_distinct({domains})) domain"
    )
    # Generate one path prefix per distinct prefix length in the domain, rather than one per rule.
    prefix_lengths = broadcast_if_small(
        valid_rules.selectExpr("domain", "length(prefix) AS n").distinct()
    )
    with_lengths = skew_safe_join(
        candidates, prefix_lengths, ["domain"], "inner"
    ).where("n <= length(path)")
    prefixes = with_lengths.selectExpr(
        "host", "path", "domain", "left(path, n) AS prefix"
    )
    return (
        skew_safe_join(prefixes, valid_rules, ["domain", "prefix"], "inner")
        .selectExpr("host", "path", "concat(domain, prefix) AS rule", "allowed")
        .groupBy("host", "path")
        .agg(F.expr("max(struct(length(rule), allowed, rule)) AS best"))
        .select("host", "path", "best.rule", "best.allowed")
    )


def _find_blocked_aliases(edges: DataFrame, matched_locations: DataFrame) -> DataFrame:
    """Return ``(address, blocked_alias)`` for alias components that match only block rules."""
    non_roots = connected_components(
        edges.selectExpr("source.address AS a", "target.address AS b")
    )
    roots = non_roots.selectExpr("component AS node", "component").distinct()
    components = non_roots.union(roots).withColumnRenamed("node", "address")
    blocked = (
        skew_safe_join(matched_locations, components, ["address"], "inner")
        .groupBy("component")
        .agg(F.expr("any(allowed) AS allowed"), F.min("address").alias("blocked_alias"))
        .where("NOT allowed")
    )
    return skew_safe_join(components, blocked, ["component"], "inner").select(
        "address", "blocked_alias"
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block ``pages`` (``page_id, url, html``) using ``rules`` (``host, path, verdict``).

    Returns one row per input row: ``page_id, host, path, rule, verdict, blocked_alias``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest rule wins, and ties go to ``allow``. Rules without a host or with a verdict other than
    ``allow`` or ``block`` are ignored; a null path matches all paths.

    Canonical links and meta refresh redirects in the HTML, plus the crawler's ``redirects`` (``url,
    location``), group addresses into connected components of aliases. A page with no matching rule
    is blocked if a rule blocks one of its aliases, crawled or not, and no rule allows any of them;
    ``blocked_alias`` is then the blocked address that sorts first. Other unmatched pages are
    allowed. A URL that is null or lacks ``://`` has an empty host and path, and no aliases. Empty
    ``pages`` returns no rows, empty ``rules`` allows every page, and extra columns are ignored. Very
    long pages are scanned in full, in linear time.
    """
    parsed_pages = materialize(
        pages.selectExpr(
            "page_id",
            f"{_location('string(url)')} AS source",
            f"{_extract_alias_hrefs('string(html)')} AS hrefs",
        )
    )
    links = parsed_pages.selectExpr("source", "explode(hrefs) AS href")
    if redirects is not None:
        links = links.union(redirects.selectExpr(_location("url"), "location"))
    edges = materialize(
        links.selectExpr(
            "source", f"explode(array({_resolve_href('href', 'source')})) AS url"
        )
        .selectExpr("source", f"{_location('url')} AS target")
        .where("source.address != target.address")
    )

    page_locations = parsed_pages.select("page_id", "source.*")
    endpoints = edges.selectExpr("inline(array(source, target))")
    locations = page_locations.drop("page_id").union(endpoints).distinct()
    best_rules = broadcast_if_small(_match_most_specific_rules(locations, rules))
    matched_locations = skew_safe_join(locations, best_rules, ["host", "path"], "inner")
    blocked = broadcast_if_small(_find_blocked_aliases(edges, matched_locations))
    return skew_safe_join(
        skew_safe_join(page_locations, best_rules, ["host", "path"]),
        blocked,
        ["address"],
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "if(coalesce(allowed, blocked_alias IS NULL), 'allow', 'block') AS verdict",
        "if(rule IS NULL, blocked_alias, NULL) AS blocked_alias",
    )
