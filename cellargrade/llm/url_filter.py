"""Filter URLs by site rules and wildcard patterns, using only built-in DataFrame functions.

Each rule is compiled to a regular expression and indexed by its literal token that occurs in the
fewest URLs. A URL's tokens are joined to this inverted index, and only the candidate expressions
are evaluated. The cost per URL is therefore nearly independent of the number of rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellargrade.frames import BROADCAST_ROWS
from cellargrade.llm import urls
from cellargrade.llm.rows import deduplicate_by_id, stored, join_aggregate

# An index above BROADCAST_BYTES uses a shuffle join, with skewed tokens salted into slices of
# about URLS_PER_SLICE URLs.
BROADCAST_BYTES = 32 << 20
URLS_PER_SLICE = 100_000

# Added to every URL. Serves as the index key for rules with no guaranteed complete token.
_WILDCARD_TOKEN = ""
_PRECEDENCE_COLUMNS = ["is_site", "priority", "allows", "rule"]


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The rule
    name is the host followed by the path. A null path is treated as empty, and rules without a
    host are dropped.
    """
    host = urls.lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule_name = F.concat(host, path)
    host_end = F.when(path == "", F.lit(r"(?:/|\z)")).otherwise(F.lit("(?=/)"))
    return rules.filter(F.length("host") > 0).select(
        rule_name.alias("rule"),
        F.lit(True).alias("is_site"),
        (F.col("verdict") == "allow").alias("allows"),
        F.length(rule_name).alias("priority"),
        F.concat(
            F.lit(r"^(?:[^/]*\.)?"), _escape_regex(host), host_end, _escape_regex(path)
        ).alias("regex"),
        _extract_complete_tokens(F.concat(F.lit("."), host, F.lit("/"), path)).alias(
            "tokens"
        ),
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile the ``pattern`` column, which uses Adblock filter syntax without filter options.

    A pattern blocks URLs that contain it, ignoring ASCII case. ``*`` matches any text and ``^``
    matches a separator or the end. ``|`` anchors a pattern to the start or end of the URL, and
    ``||`` to the start of a host label. A leading ``@@`` marks an exception, which overrides all
    blocking patterns. Null patterns, empty patterns and comments starting with ``!`` are dropped.
    """
    syntax = r"(?s)^(@@)?(\|{0,2})(.*?)(\|?)\z"
    pattern = urls.lower_ascii(F.col("pattern"))
    exception, start, body, end = (
        F.regexp_extract(pattern, syntax, n) for n in range(1, 5)
    )
    anchor = F.when(start == "||", r"^[^:/?#]*://(?:[^/?#]*\.)?").when(
        start == "|", "^"
    )
    # A leading wildcard is redundant in an unanchored search and would make it quadratic.
    trimmed = F.when(start == "", F.regexp_replace(body, r"^\*+", "")).otherwise(body)
    escaped = F.replace(
        _escape_regex(F.regexp_replace(trimmed, r"\*+", "*")), F.lit(r"\*"), F.lit(".*")
    )
    regex = F.concat(
        F.lit("(?s)"),
        anchor.otherwise(""),
        F.replace(escaped, F.lit(r"\^"), F.lit(r"(?:[^a-z0-9_.%-]|\z)")),
        F.when(end == "|", r"\z").otherwise(""),
    )
    return rules.filter((body != "") & ~pattern.startswith("!")).select(
        F.col("pattern").alias("rule"),
        F.lit(False).alias("is_site"),
        (exception != "").alias("allows"),
        (exception != "").cast("int").alias("priority"),
        regex.alias("regex"),
        _extract_complete_tokens(F.concat(start, body, end)).alias("tokens"),
    )


def apply_url_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``pattern``, ``verdict`` per page.

    ``rules`` is any union of compiled rules. The longest matching site rule takes precedence and
    is reported in ``rule``. Otherwise a matching pattern applies and is reported in ``pattern``.
    The default verdict is ``allow``. Ties favor allow rules, then the name that sorts last. A URL
    that is null or has no ``://`` gets an empty host and path, so it matches no site rule.
    """
    url = F.col("url")
    parsed = deduplicate_by_id(pages.select("page_id", "url"), "page_id", "url").select(
        "page_id", "url", urls.host(url).alias("host"), urls.path(url).alias("path")
    )
    lower_url = urls.lower_ascii(F.coalesce(url, F.lit("")))
    tokens = F.array_union(
        F.split(lower_url, "[^a-z0-9]+"), F.array(F.lit(_WILDCARD_TOKEN))
    )
    url_tokens = parsed.select("*", F.explode(tokens).alias("token"))

    candidates = _join_candidate_rules(url_tokens, rules)
    match_text = F.when(F.col("is_site"), F.concat("host", "path")).otherwise(lower_url)
    is_match = F.when(
        F.col("regex").isNotNull(), F.regexp_like(match_text, F.col("regex"))
    )
    # Always keep the wildcard token's row so that every page gets a verdict.
    matches = candidates.withColumn(
        "fit", F.when(is_match, F.struct(*_PRECEDENCE_COLUMNS))
    )
    matches = matches.filter(
        F.col("fit").isNotNull() | (F.col("token") == _WILDCARD_TOKEN)
    )
    best_matches = matches.groupBy(*parsed.columns).agg(F.max("fit").alias("best"))
    best = F.col("best")
    return best_matches.select(
        *parsed.columns,
        F.when(best.is_site, best.rule).alias("rule"),
        F.when(~best.is_site, best.rule).alias("pattern"),
        F.when(~best.allows, "block").otherwise("allow").alias("verdict"),
    )


def _join_candidate_rules(url_tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """Left join each URL token to the rules indexed by that token."""
    url_counts = url_tokens.groupBy("token").agg(F.count("*").alias("n_urls"))
    index = _build_rule_index(rules, url_counts)
    size = index.select(
        F.sum(F.octet_length(F.concat("rule", "regex", "token")) + 64)
    ).first()[0]
    if (size or 0) <= BROADCAST_BYTES:
        return url_tokens.join(F.broadcast(index), "token", "left")

    skewed_tokens = F.broadcast(_find_skewed_tokens(url_counts))
    url_tokens, index = (
        df.withColumn("hash", F.xxhash64("token")).join(skewed_tokens, "hash", "left")
        for df in (url_tokens, index)
    )
    n_slices = F.coalesce("n_slices", F.lit(1))
    url_tokens = url_tokens.withColumn("slice", F.pmod(F.xxhash64("page_id"), n_slices))
    index = index.withColumn("slice", F.explode(F.sequence(F.lit(0), n_slices - 1)))
    url_tokens, index = (df.drop("hash", "n_slices") for df in (url_tokens, index))
    return url_tokens.join(index.hint("merge"), ["token", "slice"], "left")


def _find_skewed_tokens(url_counts: DataFrame) -> DataFrame:
    """Return ``hash`` and ``n_slices`` for the tokens that need more than one slice.

    Slices are sized so that fewer than ``BROADCAST_ROWS`` tokens qualify.
    """
    counts = url_counts.filter(F.col("n_urls") > URLS_PER_SLICE)
    counts = stored(
        counts.groupBy(F.xxhash64("token")).sum("n_urls").toDF("hash", "n_urls")
    )
    total = counts.select(F.sum("n_urls")).first()[0] or 0
    n_slices = F.ceil(
        F.col("n_urls") / max(URLS_PER_SLICE, total // BROADCAST_ROWS + 1)
    )
    return counts.select("hash", n_slices.alias("n_slices")).filter("n_slices > 1")


def _build_rule_index(rules: DataFrame, url_counts: DataFrame) -> DataFrame:
    """Index each rule by its rarest token, ranked by URL count and then by rule count."""
    tokens = F.explode(F.array_union("tokens", F.array(F.lit(_WILDCARD_TOKEN)))).alias(
        "token"
    )
    rule_tokens = stored(
        rules.fillna({"allows": False}).select(*_PRECEDENCE_COLUMNS, "regex", tokens)
    )
    rule_counts = rule_tokens.groupBy("token").agg(F.count("*").alias("n_rules"))
    token_stats = rule_counts.join(url_counts, "token", "left").fillna(0)
    rarest = F.min(
        F.struct(F.col("token") == _WILDCARD_TOKEN, "n_urls", "n_rules", "token")
    ).token
    index = (
        join_aggregate(rule_tokens, token_stats, "token")
        .groupBy(*_PRECEDENCE_COLUMNS, "regex")
        .agg(rarest.alias("token"))
    )
    return stored(index)


def _escape_regex(literal: Column) -> Column:
    return F.regexp_replace(literal, r"(\p{Punct})", r"\\$1")


def _extract_complete_tokens(rule: Column) -> Column:
    """Extract the alphanumeric tokens that are not adjacent to a wildcard or an unanchored end."""
    token_regex = r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
    return F.regexp_extract_all(urls.lower_ascii(rule), F.lit(token_regex), 0)
