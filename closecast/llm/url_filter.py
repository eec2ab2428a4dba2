"""URL filtering with rules indexed by their rarest literal token, using only built-in Spark functions.

Each rule compiles to a regular expression and the tokens (alphanumeric runs) that a matching URL must contain. The
rule is indexed by whichever of those tokens appears in the fewest URLs. An equi-join on a URL's tokens then finds its
candidate rules, and only their expressions are evaluated: a few per URL, regardless of the size of the list.

There are three kinds of rule:

- A *site rule* has a `host` and a `path`. It matches that host and its subdomains if its path is a prefix of the
  URL's path. The longest match wins, and blocking rules win ties.
- A *pattern rule* uses ad-block filter syntax and is case-insensitive: `*` matches any text, `^` a separator or the
  end, a leading `||` the start of the host or of one of its labels, and `|` the start of the host or the end of
  the URL. It is matched against host, path and query. Patterns apply when no site rule matches, and allow rules win.
- A *host rule* has the same priority as a pattern but matches like a site rule, and only on the host that a browser
  would request, so the user name, port, path and query cannot spoof it. Blocklist exceptions are always host rules.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    when,
)

from closecast.llm.columns import lower_ascii, empty_if_null
from closecast.llm.skew import skew_join_aggregate
from closecast.llm.tables import stage
from closecast.partitioning import broadcast_if_fits
from closecast.sources.workspace import require_path

ALLOW, BLOCK = "allow", "block"

# Common patterns for advertising, tracking, spam, gambling and adult hosts, downloads, and pages without prose.
BLOCKED_PATTERNS = tuple("""
    ||ad. ||ads. ||ads- ||adserver. ||banners. ||track. ||tracker. ||tracking. -track. /adclick^ /pagead/
    ||spam. ||spam- -pills. -pharmacy. ^viagra^ ^cialis^ ^payday-loans^ ^casino^ ^porn^ ^xxx^ ^warez^
    .exe| .apk| .torrent| /wp-login.php /wp-admin/ /cart/add^ /checkout^ ^replytocom= ^phpsessid= /calendar/*^year=
    """.split())
ALLOWED_PATTERNS = ("||edu/", "||gov/")
EXCEPTION_PREFIX = "@@"

_HOST_PATTERN = r"[\w-]++(?:\.[\w-]++)*+"
_TOKEN_PATTERN = "[a-z0-9]+"
# Added to every URL's tokens and used as the index key for rules with no literal token.
_MATCH_ALL_TOKEN = ""


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from `action`, `host` and `path`. Skip rows without a host and treat a null path as empty."""
    host = lower_ascii(col("host"))
    path = empty_if_null("path")
    name = concat(host, path)
    regex = concat(
        lit(r"\A(?:[^/?]*\.)?"),
        _escape_regex(host),
        lit(r"(?=[/?]|\z)"),
        _escape_regex(path),
    )
    priority = 2 * length(name) + (col("action") == BLOCK).cast("int")
    return _normalize_rules(
        rules.where(host != ""), name, True, priority, regex, concat(name, lit("*"))
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile pattern rules from `action` and `pattern`. Skip rows with a null or empty pattern."""
    pattern = col("pattern")
    body = regexp_replace(pattern, r"\A\|\|?|\|\z", "")
    has_start_anchor = pattern.startswith("|")
    has_end_anchor = pattern.endswith("|")
    prefix_regex = (
        when(pattern.startswith("||"), r"(?:[^/?]*?[.@])??")
        .when(has_start_anchor, "")
        .otherwise(".*?")
    )

    # Wrap each segment between wildcards in an atomic group so that no URL can cause catastrophic backtracking.
    body_regex = replace(_escape_regex(body), lit(r"\*"), lit(")(?>.*?"))
    body_regex = replace(body_regex, lit(r"\^"), lit(r"(?:[^a-z0-9]|\z)"))
    regex = concat(
        lit(r"(?si)\A(?>"),
        prefix_regex,
        body_regex,
        when(has_end_anchor, r"\z)").otherwise(")"),
    )
    wildcard_pattern = concat(
        when(has_start_anchor, "").otherwise("*"),
        body,
        when(has_end_anchor, "").otherwise("*"),
    )
    priority = (col("action") == ALLOW).cast("int")
    return _normalize_rules(
        rules.where(pattern != ""), pattern, False, priority, regex, wildcard_pattern
    )


def compile_host_rules(rules: DataFrame) -> DataFrame:
    """Compile host rules from `action`, `host` and `path`. Skip rows without a host and treat a null path as empty."""
    host = lower_ascii(col("host"))
    path = empty_if_null("path")
    prefix_regex = r"(?i)\A(?:[^/?\\]*@)?+(?:[^/?\\:]*\.)?"
    suffix_regex = r"\.?(?::[0-9]*)?(?=[/?\\]|\z)"
    regex = concat(
        lit(prefix_regex), _escape_regex(host), lit(suffix_regex), _escape_regex(path)
    )
    name = concat(lit("||"), host, when(path == "", "^").otherwise(path))
    priority = (col("action") == ALLOW).cast("int")
    return _normalize_rules(
        rules.where(host != ""), name, False, priority, regex, concat(name, lit("*"))
    )


def compile_blocklist_rules(lines: DataFrame) -> DataFrame:
    """Compile rules from lines of ad-block lists, hosts files and plain domain lists in the `value` column.

    `||host^`, a bare domain and the domains after an IP address block those hosts. `@@||host^` and `@@||host/path` are
    exceptions. Comments, element-hiding rules (`##`), rules with request options (`$`) and exceptions without a host
    are skipped. Any other line is a blocking pattern.
    """
    line = regexp_replace("value", r"\A\s++|\s++(?:#.*)?\z", "")
    is_exception = line.startswith(EXCEPTION_PREFIX)
    host_rule_regex = (
        rf"\A(?:{EXCEPTION_PREFIX})?\|\|({_HOST_PATTERN})(?:\^|(/[^*^|]*))\z"
    )
    domains = regexp_extract(
        line, rf"\A(?:[0-9a-f.:]++\s++)?((?:(?=[\w-]++\.){_HOST_PATTERN}\s*+)++)\z", 1
    )
    hosts = concat(regexp_extract(line, host_rule_regex, 1), domains)
    rules = lines.where(~line.rlike(r"\A[!#\[]|#[@?]?#|\$")).select(
        when(is_exception, ALLOW).otherwise(BLOCK).alias("action"),
        explode(split(hosts, r"\s+")).alias("host"),
        regexp_extract(line, host_rule_regex, 2).alias("path"),
        when(~is_exception & (hosts == "") & ~line.rlike(r"\s"), line).alias("pattern"),
    )
    return compile_host_rules(rules).unionByName(compile_pattern_rules(rules))


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or all files under a directory, and compile the lines with `compile_blocklist_rules`."""
    return compile_blocklist_rules(
        spark.read.text(require_path(spark, path), recursiveFileLookup=True)
    )


def classify_urls(df: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Add `host`, `path`, the winning site `rule` or `pattern`, and the `verdict`, replacing any existing such columns.

    `rules` holds compiled rules of any kind. The host is the lowercased text from the first `://` up to `/`, `?` or
    `#`, and the path is the text after it up to `?` or `#`. Both are empty if `url` is null or has no `://`.
    If no rule matches, the verdict is `default`. All rows are preserved, and duplicate URLs are evaluated once,
    regardless of length. An empty input produces an empty result.
    """
    df = df.drop("host", "path", "rule", "pattern", "verdict")
    host, path, query = (
        regexp_extract(empty_if_null("url"), "://([^/?#]*)([^?#]*)([^#]*)", group)
        for group in (1, 2, 3)
    )
    parsed_df = df.select(struct("*"), lower_ascii(host), path, query).toDF(
        "row", "host", "path", "query"
    )
    parsed_df = parsed_df.withColumn("target", concat("host", "path", "query"))

    tokens = array_append(
        array_distinct(_extract_tokens(col("target"), _TOKEN_PATTERN)), _MATCH_ALL_TOKEN
    )
    url_tokens = (
        parsed_df.select("target")
        .distinct()
        .select("target", explode(tokens).alias("token"))
    )
    rule_index = stage(index_rules(rules, url_tokens), "rule-index")
    candidates_df = url_tokens.join(broadcast_if_fits(rule_index), "token")
    matches_df = candidates_df.where(regexp_like("target", col("regex")))
    best_matches_df = matches_df.groupBy("target").agg(
        F.max(struct("priority", "name", "is_site", "action")).alias("best")
    )

    best_match = col("best")
    return skew_join_aggregate(parsed_df, best_matches_df, "target", "left").select(
        "row.*",
        "host",
        "path",
        when(best_match["is_site"], best_match["name"]).alias("rule"),
        coalesce(best_match["action"], lit(default)).alias("verdict"),
        when(~best_match["is_site"], best_match["name"]).alias("pattern"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Key each distinct rule by its least frequent `token` in `url_tokens`, breaking ties by the longest token."""
    rule_columns = [name for name in rules.columns if name != "tokens"]
    rule_tokens = rules.select(
        *rule_columns, explode_outer("tokens").alias("token")
    ).fillna(_MATCH_ALL_TOKEN, "token")
    with_counts_df = skew_join_aggregate(
        rule_tokens, url_tokens.groupBy("token").count(), "token", "left"
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return with_counts_df.groupBy(*rule_columns).agg(
        F.min(sort_key)["token"].alias("token")
    )


def _normalize_rules(
    rules: DataFrame,
    name: Column,
    is_site: bool,
    priority: Column,
    regex: Column,
    wildcard_pattern: Column,
) -> DataFrame:
    """Project rules to the common schema. Tokens next to `*` in `wildcard_pattern` may be partial, so they are skipped."""
    return rules.where(col("action").isin(ALLOW, BLOCK)).select(
        name.alias("name"),
        "action",
        lit(is_site).alias("is_site"),
        priority.alias("priority"),
        regex.alias("regex"),
        _extract_tokens(
            wildcard_pattern, rf"(?<![a-z0-9*]){_TOKEN_PATTERN}+(?!\*)"
        ).alias("tokens"),
    )


def _extract_tokens(text: Column, pattern: str) -> Column:
    return regexp_extract_all(lower_ascii(text), lit(pattern), 0)


def _escape_regex(text: Column) -> Column:
    """Escape regex metacharacters so that the text matches literally."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
