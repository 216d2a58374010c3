"""URL filtering by host and path rules that also reach the aliases of a blocked page.

Addresses joined by redirects or canonical links name one page.  Connected components over
those links carry a block decision from any address of a page to all others; an explicit
allow rule takes precedence.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmeans.llm.components import connected_components
from lexmeans.session import stored

# An attribute's value, with its quotes.
VALUE = r"""\s*=\s*("[^"]*"|'[^']*'|[^"'\s>]+)"""
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref""" + VALUE
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent""" + VALUE
BASE = r"(?is)<base\b[^>]*\bhref" + VALUE
# The target in a refresh such as "0; url='/new'", up to its closing quote.
REFRESH_TARGET = r"""(?is)^[\s\d.]*+[;,]?+\s*+(?:url\s*=\s*)?+("[^"]*|'[^']*|[^"'].*)"""
# Character references as they count in attributes, and the text between them.
REFERENCES = r"(?s)&#[0-9]+;?|&#[xX][0-9a-fA-F]+;?|&[A-Za-z][A-Za-z0-9]*(?:;|(?![A-Za-z0-9=]))|[^&]+|&"
NAMED = "\x02".join(f"{name}\x01{value}" for name, value in html5.items())
SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Lower-case host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path after the host up to ``?``, ``#`` or the end; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_address(url: Column) -> Column:
    """The address with a lower-case host and without its fragment; null without ``://``.

    Nothing else is taken for equal: only declared links say that two addresses name one page.
    """
    start, rest = F.regexp_extract(url, r"(?s)^(.*?://)", 1), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(url.contains("://"), F.concat(start, url_host(url), rest))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` needs it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def decoded_references(text: Column) -> Column:
    """``text`` of an attribute with its character references (``&amp;``, ``&#38;``) decoded."""

    def decoded(piece: Column) -> Column:
        hexadecimal = F.regexp_extract(piece, "^&#[xX]0*([0-9a-fA-F]{1,6});?$", 1)
        decimal = F.regexp_extract(piece, "^&#0*([0-9]{1,7});?$", 1)
        code = F.when(hexadecimal != "", F.conv(hexadecimal, 16, 10)).when(decimal != "", decimal).cast("int")
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        character = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        named = F.try_element_at(F.str_to_map(F.lit(NAMED), F.lit("\x02"), F.lit("\x01")), F.substring(piece, 2, 40))
        return F.when(~piece.startswith("&"), piece).when(valid, character).otherwise(F.coalesce(named, piece))

    pieces = F.transform(F.regexp_extract_all(text, F.lit(REFERENCES), F.lit(0)), decoded)
    return F.when(text.contains("&"), F.array_join(pieces, "")).otherwise(text)


def resolved_address(base: Column, target: Column) -> Column:
    """The absolute address that ``target`` means on a page at ``base``; null if there is none.

    Targets may be absolute, start with ``//``, ``/``, ``?`` or ``#``, or be relative to the
    folder of ``base``.  Targets such as ``mailto:`` have no address.
    """
    origin = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_replace(url_path(base), "[^/]*$", "")
    full = (
        F.when(target.rlike(SCHEME), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(base, SCHEME, 0), target))
        .when(target.startswith("/"), F.concat(origin, target))
        .when(target.startswith("?"), F.concat(origin, url_path(base), target))
        .when(target.startswith("#"), F.concat(F.regexp_replace(base, "(?s)#.*", ""), target))
        .when(target != "", F.concat(origin, F.when(folder == "", "/").otherwise(folder), target))
    )
    return _bound(full, lambda full: F.when(full.rlike(SCHEME + "//[^/?#]"), _without_dots(full)))


def _without_dots(url: Column) -> Column:
    """``url`` with the steps ``.`` and ``..`` of its path carried out."""
    # At the end they name a folder.
    steps = F.split(F.regexp_replace(url_path(url), r"(/\.\.?)$", "$1/"), "/")
    path = F.aggregate(
        F.slice(steps, F.lit(2), F.size(steps)),
        F.array().cast("array<string>"),
        lambda kept, step: F.when(step == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0))))
        .when(step == ".", kept)
        .otherwise(F.concat(kept, F.array(step))),
        lambda kept: F.concat(F.lit("/"), F.array_join(kept, "/")),
    )
    plain = F.concat(F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1), path, F.regexp_extract(url, r"(?s)^[^?#]*(.*)", 1))
    return F.when(url_path(url).rlike(r"/\.\.?(/|$)"), plain).otherwise(url)


def declared_links(pages: DataFrame) -> DataFrame:
    """Canonical links and redirects that pages declare in ``html``: ``from_url, to_url``.

    Relative targets are resolved against the page's ``base`` element or else its url.
    """

    def value(pattern: str) -> Column:
        return F.trim(decoded_references(F.regexp_replace(F.regexp_extract("html", pattern, 1), r"""^["']|["']$""", "")))

    declared = pages.where("url is not null").select(
        F.col("url").alias("from_url"), value(CANONICAL).alias("canonical"), value(REFRESH).alias("refresh"), value(BASE).alias("base")
    )
    refreshed = F.trim(F.regexp_replace(F.regexp_extract("refresh", REFRESH_TARGET, 1), "^[\"']", ""))
    base = F.coalesce(resolved_address(F.col("from_url"), F.col("base")), "from_url")
    return (
        declared.where("canonical != '' or refresh != ''")
        .select("from_url", base.alias("base"), F.explode(F.array("canonical", refreshed)).alias("target"))
        .select("from_url", resolved_address(F.col("base"), F.col("target")).alias("to_url"))
        .where("to_url is not null")
    )


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, host, path) that fits, as a struct ``rule, verdict``; else null.

    A rule fits its host and all subdomains when the path starts with the rule's.  Of rules
    of one length the first given wins.
    """
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        chosen = F.coalesce(
            chosen,
            F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))),
        )
    return chosen


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """A verdict for each row of ``pages`` (``page_id, url``): ``page_id, host, path, rule, verdict, inherited``.

    ``links`` (``from_url, to_url``) are redirects and canonical links.  An address with a
    rule of its own gets that rule's verdict.  Another is blocked (``inherited``) when an
    address of its component, linked ones outside ``pages`` included, is blocked by rule
    and none is allowed by rule; otherwise it is allowed.  Null and malformed urls have an
    empty host and path, fit no rule, link with nothing and are allowed.
    """
    address = page_address(F.col("url"))
    ends = [F.col("from_url"), F.col("to_url")]
    linked = stored(
        links.select(*(page_address(u).alias(n) for n, u in zip("ab", ends))).where("a != b").distinct(), "url-links"
    )
    components = stored(connected_components(linked), "url-components")
    urls = pages.select("url").union(links.select("from_url")).union(links.select("to_url"))
    ruled = urls.select(
        address.alias("node"), matching_rule(url_host(F.col("url")), url_path(F.col("url")), rules)["verdict"].alias("own")
    ).where("own is not null and node is not null")
    decided = (
        ruled.join(components, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("component"))
        .agg((F.max(F.col("own") == "block") & ~F.max(F.col("own") == "allow")).alias("blocked"))
        .where("blocked")
    )
    blocked = components.join(decided, "component", "right").select(F.coalesce("node", "component").alias("_node"), "blocked")
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), matching_rule(host, path, rules).alias("_own"), address.alias("_node"))
    inherited = F.col("_own").isNull() & F.coalesce("blocked", F.lit(False))
    return judged.join(blocked, "_node", "left").select(
        "page_id",
        "host",
        "path",
        F.col("_own.rule").alias("rule"),
        F.coalesce("_own.verdict", F.when(inherited, "block").otherwise("allow")).alias("verdict"),
        inherited.alias("inherited"),
    )
