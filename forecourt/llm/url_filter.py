"""Allow or block web pages with host and path rules, using only built-in Spark functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join

VERDICTS = ("allow", "block")
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return each ``page_id`` with its URL's ``host`` and ``path``, the best matching ``rule`` and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when its
    path is a prefix of the page's path. The longest rule takes precedence, then the longer host, then ``block``.
    Unmatched pages get a null rule and the ``default`` verdict.

    Each ``url`` is expanded into the host suffixes and path prefixes that could match a rule. These are joined to
    the rules on the first ``prefix_bytes`` of their SHA-256 digest, and matches are verified against the full
    digest. This equi-join scales to rule lists of any size; Spark only broadcasts them when they are small.

    A null URL, or one without ``://``, has an empty host and path. Every input row yields an output row, including
    duplicates and rows with a null id. A rule without a path applies to its entire host; rules with a missing host
    or an unrecognized verdict are ignored.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"The default must be one of {VERDICTS}, and the prefix 1 to 7 bytes long"
        )
    rules = _deduplicate_rules(rules)
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed_urls = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    prefix = (
        F.conv(F.substring("digest", 1, 2 * prefix_bytes), 16, 10)
        .cast("long")
        .alias("prefix")
    )
    probes = parsed_urls.select(
        "*", F.posexplode(_expression_digests(rules)).alias("place", "digest")
    )
    rules_by_prefix = rules.groupBy(prefix).agg(
        F.map_from_entries(F.collect_list(F.struct("digest", "claim"))).alias("claims")
    )
    best_matches = (
        lookup_join(probes.select("*", prefix), rules_by_prefix, "prefix")
        .groupBy(*parsed_urls.columns)
        .agg(
            F.max(F.try_element_at("claims", "digest")).alias("best"),
            F.count_if(F.col("place") == 0).alias("rows"),
        )
    )
    return best_matches.withColumn(
        "row", F.explode(F.sequence(F.lit(1), "rows"))
    ).select(
        *parsed_urls.columns,
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate the valid rules, adding a ``digest`` and a ``claim`` struct that sorts by increasing precedence."""
    valid_rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).where((F.col("host") != "") & F.col("verdict").isin(*VERDICTS))
    rule_name = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule_name), F.length("host"), rule_name.alias("rule"), "verdict"
    )
    return (
        valid_rules.groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumns(
            {"digest": _digest(F.col("host"), F.col("path")), "claim": precedence}
        )
    )


def _expression_digests(rules: DataFrame) -> Column:
    """Return the digests of a URL truncated to each shape (host label count, path length) found in ``rules``."""
    rule_shape = F.struct(
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("characters"),
    )
    shapes_json = rules.agg(F.to_json(F.collect_set(rule_shape))).first()[0]
    candidate_shapes = F.filter(
        F.from_json(F.lit(shapes_json), "array<struct<labels: int, characters: int>>"),
        lambda shape: shape.characters <= F.length("path"),
    )

    def hash_truncated_url(shape: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape.labels
        )
        return _digest(host_suffix, F.left("path", shape.characters))

    digests = F.array_distinct(F.transform(candidate_shapes, hash_truncated_url))
    return F.when(F.size(candidate_shapes) > 0, digests).otherwise(
        F.array(F.lit(None).cast("string"))
    )


def _digest(host: Column, path: Column) -> Column:
    # "?" is a safe delimiter because it cannot appear in a URL's host or path.
    return F.sha2(F.concat(host, F.lit("?"), path), 256)


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)
