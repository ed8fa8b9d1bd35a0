"""Which pages to keep, by explicit url rules and else by the reputation of their host.

A host's reputation is the share of good pages among its labelled ones, shrunk
towards its registered domain, the domain towards its public suffix, and the
suffix towards all pages. How strongly each level pulls is estimated from the
data by the method of moments for beta-binomial counts, so hosts with few labels
or none lean on what is known about their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """`allow` or `block` for a host with its subdomains and a path prefix, written like `example.org/en/`."""

    verdict: str
    place: str

    def fits(self, host: Column, path: Column) -> Column:
        own_host, slash, rest = self.place.partition("/")
        return ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + rest)


@dataclass(frozen=True)
class Reputation:
    """A host is blocked when even the upper bound of its share of good pages lies below `least_good`."""

    least_good: float = 0.5
    deviations: float = 1.645
    #: Public suffixes of several labels, as `public_suffixes` reads them; any other last label is a suffix by itself.
    long_suffixes: Sequence[str] = ("ac.uk", "co.jp", "co.uk", "com.au", "com.br", "org.uk")
    weakest: float = 2.0
    strongest: float = 10_000.0


def public_suffixes(lines: Iterable[str]) -> tuple[str, ...]:
    """The suffixes of several labels in a public suffix list, which has one rule a line and comments after `//`.

    `*.ck` stands for every name under `ck`, and `!www.ck` takes one of them out again.
    """
    rules = (line.split()[0] for line in lines if line.strip() and not line.startswith("//"))
    return tuple(rule for rule in rules if "." in rule)


def _last_labels(host: Column, n: int) -> Column:
    return F.substring_index(host, ".", -n)


def _under_suffix(host: Column, suffixes: Sequence[str], more: int) -> Column:
    """The public suffix of a host with `more` labels before it; an exception decides first, then the longest rule."""
    by_kind: dict[tuple[bool, int, int], list[str]] = {}
    for rule in suffixes:
        name = rule.removeprefix("!").removeprefix("*.")
        labels = name.count(".") + 1
        length = labels - 1 if rule.startswith("!") else labels + 1 if rule.startswith("*.") else labels
        by_kind.setdefault((rule.startswith("!"), length, labels), []).append(name)
    found = [
        F.when(_last_labels(host, labels).isin(names), _last_labels(host, length + more))
        for (_, length, labels), names in sorted(by_kind.items(), reverse=True)
    ]
    return F.coalesce(*found, _last_labels(host, 1 + more))


def url_host(url: Column) -> Column:
    """Between the first `://` and the next `/`, `?`, `#` or the end, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _longest_rule(rules: Sequence[UrlRule], host: Column, path: Column, value: str) -> Column:
    ordered = sorted(rules, key=lambda rule: -len(rule.place))
    return F.coalesce(F.lit(None).cast("string"), *[F.when(rule.fits(host, path), F.lit(getattr(rule, value))) for rule in ordered])


def _strength(groups: DataFrame, settings: Reputation) -> tuple[float, float]:
    """The overall share of good pages, and how many labels the groups' common prior is worth.

    Every label counts the same in the spread between groups and in the spread
    within them, so many groups with few labels do not hide how the large ones differ.
    """
    labels = F.col("labels").cast("double")
    count, total, good, sizes, squares = (
        groups.where("labels > 0")
        .agg(F.count("*"), F.sum(labels), F.sum("good"), F.sum(labels * labels), F.sum(F.col("good") * F.col("good") / labels))
        .first()
    )
    if not count:
        return 0.5, settings.weakest
    mean = good / total
    if count < 2 or total == count:
        return mean, settings.strongest
    between = (squares - good * mean) / (count - 1)
    within = (good - squares) / (total - count)
    usual_size = (total - sizes / total) / (count - 1)
    strength = usual_size * within / (between - within) if between > within else settings.strongest
    return mean, min(max(strength, settings.weakest), settings.strongest)


def host_reputations(pages: DataFrame, settings: Reputation = Reputation()) -> DataFrame:
    """(host, good_share, good_upper) for every host of `pages` (host, good), good being 1, 0 or null."""
    hosts = (
        pages.groupBy("host")
        .agg(F.count("good").alias("labels"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
        .withColumn("domain", _under_suffix(F.col("host"), settings.long_suffixes, 1))
        .withColumn("suffix", _under_suffix(F.col("host"), settings.long_suffixes, 0))
    )
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("labels").alias("labels"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("labels").alias("labels"), F.sum("good").alias("good"))

    def shrunk(prior: Column | float, strength: float) -> Column:
        return (F.col("good") + F.lit(strength) * prior) / (F.col("labels") + F.lit(strength))

    overall, strength = _strength(suffixes, settings)
    suffixes = suffixes.select("suffix", shrunk(F.lit(overall), strength).alias("suffix_share"))
    _, strength = _strength(domains, settings)
    domains = domains.join(suffixes, "suffix").select("domain", "suffix", shrunk(F.col("suffix_share"), strength).alias("domain_share"))
    _, strength = _strength(hosts, settings)
    share = F.col("good_share")
    deviation = F.sqrt(share * (1 - share) / (F.col("labels") + strength + 1))
    return (
        hosts.join(domains, ["domain", "suffix"])
        .withColumn("good_share", shrunk(F.col("domain_share"), strength))
        .select("host", "good_share", F.least(F.lit(1.0), share + settings.deviations * deviation).alias("good_upper"))
    )


def judged_pages(pages: DataFrame, rules: Sequence[UrlRule], settings: Reputation = Reputation()) -> DataFrame:
    """page_id, host, path, rule, verdict, good_share and good_upper for each row of `pages` (page_id, url, good).

    The longest rule that fits decides, and without one the host's reputation.
    A null url or one without `://` has an empty host and path; such pages share
    one reputation. Repeated rows are judged, and counted, each on its own. With
    no labels at all every page without a rule is allowed. Other columns are ignored.
    """
    host, path = F.col("host"), F.col("path")
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "good")
    known = host_reputations(parts, settings)
    by_host = F.when(F.col("good_upper") < settings.least_good, "block").otherwise("allow")
    return parts.join(known, "host").select(
        "page_id",
        "host",
        "path",
        _longest_rule(rules, host, path, "place").alias("rule"),
        F.coalesce(_longest_rule(rules, host, path, "verdict"), by_host).alias("verdict"),
        "good_share",
        "good_upper",
    )
