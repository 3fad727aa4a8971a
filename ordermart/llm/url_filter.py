"""Match URLs against any number of allow and block rules by joining on hash prefixes.

A rule consists of a host and a path. Each URL is expanded into candidate expressions that a rule
could match: a host suffix followed by a path prefix. Candidates are equi-joined to rules on the
first four bytes of their SHA-256 digests, and each match is verified against the full digest.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.expressions import ascii_lower
from ordermart.llm.storage import store
from ordermart.operators.frames import join_null_safe, overall, create_small_df

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Create a rules DataFrame from (verdict, host, path) tuples."""
    return create_small_df(
        spark, list(rules), "verdict string, host string, path string"
    )


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``basis`` per row of ``pages``.

    The host follows the first ``://`` and has A-Z lower-cased; the path ends at ``?`` or ``#``. Both
    are empty if the URL is null or has no ``://``. A rule matches its host and all subdomains if its
    path is a prefix of the URL's. The longest match takes precedence, with ties going to block
    rules, and is returned as ``rule``.

    If no rule matches the raw URL, it is normalized as a browser would and matched again: the user
    name, port and trailing dot are removed, and an empty path becomes ``/``. ``basis`` is the rule
    that determined the verdict, from either form; if there is none, the verdict is ``default``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. Rules with another verdict or
    no host are ignored, a null path matches every path, and duplicates are dropped.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("a hash prefix has 1 to 7 bytes")
    rules = _store_valid_rules(rules)
    url = F.coalesce("url", F.lit(""))
    urls = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )

    def add_hash_prefix(df: DataFrame, digest_col: str) -> DataFrame:
        prefix_hex = F.hex(F.substring(digest_col, 1, prefix_bytes))
        return df.withColumn("prefix", F.conv(prefix_hex, 16, 10).cast("long"))

    url_digests = _expand_url_digests(urls.select("host", "path").distinct(), rules)
    candidates = add_hash_prefix(url_digests, "digest").join(
        add_hash_prefix(rules, "rule_digest"), "prefix"
    )
    precedence = F.expr(
        "struct(length(rule) AS length, verdict = 'block' AS blocks, rule, verdict)"
    )
    is_full_match = F.col("digest") == F.col("rule_digest")
    best_matches = candidates.groupBy("host", "path").agg(
        F.max(F.when(is_full_match & F.col("as_written"), precedence)).alias("written"),
        F.max(F.when(is_full_match, precedence)).alias("either"),
    )
    return join_null_safe(urls, best_matches, ["host", "path"], "left").select(
        *urls.columns,
        "written.rule",
        F.coalesce("written.verdict", "either.verdict", F.lit(default)).alias(
            "verdict"
        ),
        F.coalesce("written.rule", "either.rule").alias("basis"),
    )


def _digest(host: Column, path: Column) -> Column:
    # A URL's host and path cannot contain "#", so it is an unambiguous separator.
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _store_valid_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.where("verdict IN ('allow', 'block') AND host != ''").select(
        "verdict",
        F.concat(host, path).alias("rule"),
        _digest(host, path).alias("rule_digest"),
        F.size(F.split(host, r"\.")).alias("host_labels"),
        F.length(path).alias("path_length"),
    )
    return store(valid_rules.distinct(), "url-rules")


def _expand_url_digests(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute a ``digest`` for each host suffix and path prefix whose lengths occur in the rules.

    Both sets of lengths are bounded by the longest rule, regardless of the number of rules, so the
    fan-out is capped even for very long URLs.
    """
    url_variants = urls.select(
        "host",
        "path",
        F.inline(
            F.array_distinct(
                F.array(
                    F.struct(F.col("host").alias("site"), F.col("path").alias("page")),
                    F.struct(
                        F.regexp_replace("host", r"(?s)^.*@|\.?(:\d*)?\z", "").alias(
                            "site"
                        ),
                        F.expr("if(path = '', '/', path)").alias("page"),
                    ),
                )
            )
        ),
    )
    host_labels = F.split("site", r"\.")
    suffixes = url_variants.withColumn(
        "labels", F.explode(overall(rules, F.collect_set("host_labels")))
    )
    prefixes = suffixes.where(F.col("labels") <= F.size(host_labels)).withColumn(
        "characters", F.explode(overall(rules, F.collect_set("path_length")))
    )
    return prefixes.where("characters <= length(page)").select(
        "host",
        "path",
        F.expr("site = host AND page = path AS as_written"),
        _digest(
            F.expr("substring_index(site, '.', -labels)"),
            F.expr("left(page, characters)"),
        ).alias("digest"),
    )
