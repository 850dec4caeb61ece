"""Allowing and blocking pages by their address, with SQL functions only.

Every address stands for a few keys: its domains, each with the beginnings of its path. All keys of
the corpus form the universe of a Bloom filter cascade, which then says exactly which of them are
rules or listed domains. The pages themselves are not joined or shuffled, unless the list is too
large for a cascade that travels with every task. A join then gives the same verdicts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.bloom_cascade import BloomCascade, CascadeTooLarge
from landfall.llm.corpus import from_keyed_rows, whole_text
from landfall.llm.expressions import ascii_lower, let
from landfall.llm.scratch import scratch_tables
from landfall.operators.lookup import Lookup

ALLOW, BLOCK = "allow", "block"
_BLOCKLIST_KIND = "listed"

# Words in a domain name that mark gambling, adult, drug, spam and advertising sites.
BLOCKLIST_KEYWORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    max_filter_bytes: int = 16 << 20,
) -> DataFrame:
    """``pages`` with the host and path of their ``url``, the deciding rule and the verdict.

    One of the ``rules`` (host, path, verdict) fits its host and all subdomains if the page's path
    starts with its own. The longest rule wins; on a tie, blocking does. Where none fits, ``rule``
    is null and the page is blocked if one of its domains is on the ``blocklist`` (domain).

    A url that is null or lacks ``://`` has an empty host and path, and is allowed. A null rule
    path is empty, and rules and domains without a host are ignored. Urls of any length are judged,
    each row on its own. All rows and columns come back; the four results replace namesakes.
    The list may have any size: beyond a cascade of ``max_filter_bytes`` it is joined instead.
    """
    entries = rules.select(whole_text("host"), whole_text("path"), "verdict").union(
        blocklist.select(whole_text("domain"), F.lit(""), F.lit(_BLOCKLIST_KIND))
    )
    entries = entries.where("host != ''").withColumn("host", ascii_lower(F.col("host")))
    depths, path_lengths = entries.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()

    rows = pages.select(*_parse_host_and_path(), F.struct("*").alias("row"))
    candidates = _candidate_entries(depths or [1], path_lengths or [0])
    listed = entries.select(_lookup_key(F.col("verdict"), F.concat("host", "path")))
    asked = rows.select("host", "path", F.inline(candidates))
    asked = asked.select("*", _lookup_key(F.col("kind"), F.col("name")))
    try:
        cascade = BloomCascade.of(
            listed, asked.select("key"), max_bytes=max_filter_bytes
        )
    except CascadeTooLarge:
        rows = _find_best_matches(asked, listed).attach_to(rows, ["host", "path"])
    else:
        fitting = F.filter(
            candidates, lambda c: cascade.contains(_lookup_key(c["kind"], c["name"]))
        )
        rows = rows.withColumn("best", F.array_max(fitting))
    return from_keyed_rows(
        rows,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.when(F.col("best.kind") != _BLOCKLIST_KIND, F.col("best.name")),
        verdict=F.when(F.col("best.kind") != ALLOW, BLOCK).otherwise(ALLOW),
    )


def build_keyword_blocklist(
    pages: DataFrame, words: Sequence[str] = BLOCKLIST_KEYWORDS
) -> DataFrame:
    """A blocklist of the sites in ``pages`` that have one of ``words`` as a word of their name.

    ``m.casino-win.example`` gives ``casino-win.example``, but ``downloads.example`` gives nothing.
    """
    label = rf"(?:[^.]*-)?(?:\Q{r'\E|\Q'.join(words)}\E)(?:-[^.]*)?"
    hosts = pages.select(*_parse_host_and_path()).select("host").distinct()
    domains = hosts.select(
        F.regexp_extract("host", rf"(?:^|\.)({label}\..+)", 1).alias("domain")
    )
    return domains.where("domain != ''")


def _find_best_matches(asked: DataFrame, listed: DataFrame) -> Lookup:
    """Per host and path, the ``best`` of its ``asked`` candidates whose key is ``listed``."""
    best = F.max(F.struct("rank", "kind", "name")).alias("best")
    with scratch_tables(asked.sparkSession) as store:
        fitting = Lookup.of(listed.distinct(), store).attach_to(asked, ["key"], "semi")
        return Lookup.of(fitting.groupBy("host", "path").agg(best))


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(whole_text("url"), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def _lookup_key(kind: Column, name: Column) -> Column:
    return F.concat(kind, F.lit(" "), name).alias("key")


def _candidate_entries(depths: list[int], path_lengths: list[int]) -> Column:
    """The entries that would fit a page, as (rank, kind, name). Any rule outranks the blocklist.

    Only domains and path beginnings as long as those of some entry are formed.
    """

    def candidate(kind: str, name: Column) -> Column:
        rank = F.lit(0) if kind == _BLOCKLIST_KIND else F.length(name)
        return F.struct(
            rank.alias("rank"), F.lit(kind).alias("kind"), name.alias("name")
        )

    def of_domain(domain: Column) -> Column:
        names = F.transform(
            F.lit(path_lengths), lambda n: F.concat(domain, F.left("path", n))
        )
        rules = F.transform(
            names, lambda n: F.array(candidate(ALLOW, n), candidate(BLOCK, n))
        )
        return F.array_append(F.flatten(rules), candidate(_BLOCKLIST_KIND, domain))

    return F.concat(
        *(let(F.substring_index("host", ".", -depth), of_domain) for depth in depths)
    )
