"""URL filtering with site allow/block lists and association rules mined from labelled URLs by FP-growth.

A mined rule is a set of tokens that blocks every URL containing all of them. Rules are matched through an
inverted index. Each rule is indexed only by its rarest token, so a URL joins to few candidate rules and
common tokens such as ``com`` cause almost no fan-out.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    to_json,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from crashlake.functions.basics import row_hash
from crashlake.llm.rows import PACKED_COLUMNS, ROW_STRUCT, pack_columns
from crashlake.operators.lookup import skew_aware_join, lookup_join
from crashlake.scratch import pin, pin_with_count

ALLOW, BLOCK = "allow", "block"

MIN_SUPPORT = 0.02
MIN_BLOCKED = 3
MIN_CONFIDENCE = 0.8

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
_RESULT_COLUMNS = ["host", "path", "rule", "verdict", "mined_rule", "confidence"]


def url_host() -> Column:
    """Extract the ASCII-lowercased host of ``url`` (first ``://`` up to ``/``, ``?`` or ``#``); empty if absent."""
    return translate(_url_part(1), ascii_uppercase, ascii_lowercase)


def url_tokens() -> Column:
    """Return distinct ``url`` tokens in order, prefixed ``host:``, ``path:`` or ``query:``. Numbers become 0."""

    def tokenise_part(prefix: str, index: int) -> Column:
        normalised = regexp_replace(lower(_url_part(index)), "[0-9]+", "0")
        tokens = regexp_extract_all(normalised, lit(r"[\p{L}0]+"), 0)
        return transform(tokens, lambda token: concat(lit(prefix), token))

    return array_distinct(
        concat(
            tokenise_part("host:", 1),
            tokenise_part("path:", 2),
            tokenise_part("query:", 3),
        )
    )


def build_site_rules(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Parse one or more pairs like ``("block", "example.org/ads/")`` into ``host``, ``path`` and ``verdict``."""
    rows = [array(lit(verdict), lit(site)) for verdict, site in rules]
    site_rules = spark.range(1).select(explode(array(*rows)).alias("rule"))
    host, path = (
        regexp_extract(col("rule")[1], "([^/]*)(.*)", group) for group in (1, 2)
    )
    return site_rules.select(
        host.alias("host"), path.alias("path"), col("rule")[0].alias("verdict")
    )


def mine_url_rules(
    labelled: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_blocked: int = MIN_BLOCKED,
) -> DataFrame:
    """Mine blocking rules, each a set of ``tokens``, from all rows of ``labelled`` (``url``, ``blocked``).

    ``support`` is the fraction of blocked rows that a rule matches; it must match at least ``min_blocked``.
    ``confidence`` is the fraction of matched rows that are blocked, smoothed with one extra allowed row so
    that a few chance matches do not produce a rule. Supersets of other rules are pruned as redundant. ``key``
    is the rule's inverted index key. A rule may have any number of tokens, from any part of a URL.

    Rows with a null label are ignored, a null URL has no tokens, and duplicate rows are each counted. The
    result is empty if there are no blocked rows.
    """
    tokenised = labelled.filter(isnotnull("blocked")).select(
        url_tokens().alias("url_tokens"), "blocked"
    )
    totals = tokenised.groupBy("url_tokens").agg(
        count("*").alias("n"), count_if("blocked").alias("n_blocked")
    )
    urls = pin(totals.withColumn("url_id", row_hash("url_tokens")))
    n_blocked = urls.agg(F.sum("n_blocked")).first()[0] or 0
    min_count = max(min_blocked, min_support * n_blocked)
    confidence = col("n_blocked") / (col("n") + 1)
    is_confident = confidence >= min_confidence

    frequent_tokens = pin(_token_counts(urls).filter(col("n_blocked") >= min_count))
    blocked = tokenised.filter("blocked").select(row_hash("url_tokens").alias("url_id"))
    # Skip tokens that qualify as rules on their own: any longer rule containing one is redundant.
    itemsets = _frequent_itemsets(
        blocked, urls, frequent_tokens.filter(~is_confident), min_count
    )
    singletons = frequent_tokens.filter(is_confident).select(
        array("key").alias("tokens")
    )
    candidates = pin(
        _index_by_rarest_token(singletons.unionByName(itemsets), frequent_tokens)
    )

    by_rule = _match_token_rules(urls, candidates).groupBy("tokens", "key")
    confident = by_rule.agg(
        F.sum("n").alias("n"), F.sum("n_blocked").alias("n_blocked")
    ).filter(is_confident)
    support = try_divide("n_blocked", lit(n_blocked))
    rules = pin(
        confident.select(
            "tokens", "key", support.alias("support"), confidence.alias("confidence")
        )
    )
    rules_as_urls = rules.select(
        col("tokens").alias("longer"), col("tokens").alias("url_tokens")
    )
    supersets = _match_token_rules(rules_as_urls, rules).filter(
        col("tokens") != col("longer")
    )
    return pin(
        rules.join(
            supersets.select(col("longer").alias("tokens")), "tokens", "left_anti"
        )
    )


def filter_urls(
    pages: DataFrame, site_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Classify each row's ``url`` with ``site_rules``, falling back to ``mined_rules`` if none matches.

    A site rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    rule wins, with ties broken by longer host, then block over allow. Unmatched URLs are allowed. Adds or
    overwrites these columns: ``host``, ``path``, ``verdict``, the site ``rule``, and the highest-confidence
    ``mined_rule`` with its ``confidence``.

    A URL that is null or lacks ``://`` has an empty host and path. Each distinct URL is classified once.
    """
    url_id = row_hash("url").alias("url_id")
    url_columns = [
        url_host().alias("host"),
        _url_part(2).alias("path"),
        url_tokens().alias("url_tokens"),
    ]
    urls = pin(pages.select("url").distinct().select(url_id, *url_columns))
    best_rule = F.max(
        struct("confidence", array_join("tokens", " ").alias("mined_rule"))
    ).alias("surest")
    mined_matches = (
        _match_token_rules(urls.select("url_id", "url_tokens"), mined_rules)
        .groupBy("url_id")
        .agg(best_rule)
    )
    joined = urls.join(_match_site_rules(urls, site_rules), "url_id", "left").join(
        mined_matches, "url_id", "left"
    )
    verdict = coalesce("verdict", when(isnotnull("surest"), BLOCK).otherwise(ALLOW))
    verdicts = pin(
        joined.select(
            "url_id", "host", "path", "rule", verdict.alias("verdict"), "surest.*"
        )
    )
    packed = pages.select(url_id, pack_columns(pages, replaced=_RESULT_COLUMNS))
    return skew_aware_join(
        packed, (verdicts, ["url_id"]), spread_by=to_json(ROW_STRUCT)
    ).select(PACKED_COLUMNS, *_RESULT_COLUMNS)


def _url_part(index: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _URL_PATTERN, index)


def _token_counts(urls: DataFrame) -> DataFrame:
    """Return row counts per token (``key``) and ``cover``, a 128-bit fingerprint of the URLs containing it."""
    fingerprint = array(*[bit_xor(xxhash64(lit(seed), "url_id")) for seed in (0, 1)])
    postings = urls.withColumn("key", explode("url_tokens")).groupBy("key")
    return postings.agg(
        F.sum("n").alias("n"),
        F.sum("n_blocked").alias("n_blocked"),
        fingerprint.alias("cover"),
    )


def _frequent_itemsets(
    blocked: DataFrame, urls: DataFrame, tokens: DataFrame, min_count: float
) -> DataFrame:
    """Mine sets of two or more ``tokens`` with distinct covers found in at least ``min_count`` ``blocked`` rows.

    FP-growth enumerates every subset of a frequent basket. Tokens with the same ``cover`` are interchangeable
    and no rule needs two of them, so they are collapsed into one item for mining and expanded afterwards.
    """
    merged = pin(
        tokens.groupBy("cover").agg(
            F.min("key").alias("item"), collect_list("key").alias("members")
        )
    )
    items = merged.select("item", explode("members").alias("key"))
    postings = urls.filter("n_blocked > 0").select(
        "url_id", explode("url_tokens").alias("key")
    )
    by_url = skew_aware_join(postings, (items, ["key"]), spread_by="url_id").groupBy(
        "url_id"
    )
    url_items = pin(
        by_url.agg(collect_set("item").alias("items")).filter(size("items") > 1)
    )
    baskets, n_baskets = pin_with_count(
        lookup_join(blocked, url_items, ["url_id"]).select("items")
    )
    # Subtract 0.5 so that rounding cannot raise the minimum count that FP-growth derives from minSupport.
    min_support = min(1.0, max(0.0, min_count - 0.5) / max(1, n_baskets))
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    itemsets = itemsets.filter((size("items") > 1) & (col("freq") >= min_count))

    def cartesian_product(acc: Column, members: Column) -> Column:
        return flatten(
            transform(
                acc,
                lambda prefix: transform(members, lambda x: array_append(prefix, x)),
            )
        )

    choices = (
        itemsets.withColumn("item", explode("items"))
        .join(merged, "item")
        .groupBy("items")
    )
    choices = choices.agg(collect_list("members").alias("choices"))
    expanded = aggregate(
        "choices", array(array()).cast("array<array<string>>"), cartesian_product
    )
    return choices.select(explode(expanded).alias("tokens")).select(
        sort_array("tokens").alias("tokens")
    )


def _index_by_rarest_token(itemsets: DataFrame, token_counts: DataFrame) -> DataFrame:
    keyed = itemsets.withColumn("key", explode("tokens")).join(token_counts, "key")
    return keyed.groupBy("tokens").agg(F.min(struct("n", "key"))["key"].alias("key"))


def _match_token_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``urls`` to every rule whose ``tokens`` are a subset of its ``url_tokens``.

    The other columns must be small and uniquely identify a row. Tokens not used by any rule are dropped
    first, because the remaining ones are copied into each of the URL's postings.
    """
    id_columns = [name for name in urls.columns if name != "url_tokens"]
    vocabulary = pin(rules.select(explode("tokens").alias("key")).distinct())
    postings = urls.select(*id_columns, explode("url_tokens").alias("key"))
    in_vocabulary = skew_aware_join(
        postings, (vocabulary, ["key"]), spread_by=struct(*id_columns), how="left_semi"
    )
    pruned = in_vocabulary.groupBy(id_columns).agg(
        collect_list("key").alias("url_tokens")
    )
    postings = pruned.withColumn("key", explode("url_tokens"))
    candidates = skew_aware_join(
        postings, (rules, ["key"]), spread_by=struct(*id_columns)
    )
    return candidates.filter(
        forall("tokens", lambda token: array_contains("url_tokens", token))
    )


def _match_site_rules(urls: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Return the best site rule for each matched URL, joining on host suffixes up to the maximum rule depth."""
    rules = pin(
        site_rules.select(
            col("host").alias("site"), col("path").alias("prefix"), "verdict"
        ).distinct()
    )
    max_depth = rules.agg(F.max(size(split("site", r"\.")))).first()[0] or 1
    suffixes = array_distinct(
        array(*[substring_index("host", ".", -n) for n in range(1, max_depth + 1)])
    )
    candidates = skew_aware_join(
        urls.withColumn("site", explode(suffixes)),
        (rules, ["site"]),
        spread_by="url_id",
    )
    rule = concat("site", "prefix")
    best_rule = F.max(
        struct(length(rule), length("site"), "verdict", rule.alias("rule"))
    )
    matches = candidates.filter(startswith("path", "prefix"))
    return (
        matches.groupBy("url_id")
        .agg(best_rule.alias("best"))
        .select("url_id", "best.rule", "best.verdict")
    )
