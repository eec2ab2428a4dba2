import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from closecast.llm import jobs, url_filter
from closecast.llm.url_filter import (
    index_rules,
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.llm.corpus import assert_native_plan, index_by_id, make_dataframe

URL_SCHEMA = "page_id bigint, url string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "http://planet/",
    "http://EXAMPLE.Net/en/x?a#b",
    "http://example.net/EN/",
    "http://badexample.net/en/",
    "http://example.net:80/en/",
    "http://u@example.com/de/",
    "http://a.b.example.com/de/\n",
    "http://x.com/a.net/?u=http://example.net/",
    "http://x.org?/fr/",
    "http://É.org/fr/#/de/",
    "http://x.com/" + "ab/" * 100_000,
]


def matches_pattern(pattern: str, target: str) -> bool:
    prefix = (
        r"(?:[^/?]*[.@])?"
        if pattern.startswith("||")
        else "" if pattern.startswith("|") else ".*?"
    )
    wildcards = {"*": ".*", "^": r"(?:[^a-z0-9]|\Z)"}
    body = "".join(
        wildcards.get(character) or re.escape(character)
        for character in pattern.strip("|")
    )
    return bool(
        re.match(
            prefix + body + r"\Z" * pattern.endswith("|"), target, re.I | re.S | re.A
        )
    )


def reference_verdict(url: str | None, sites, patterns) -> dict:
    parts = re.search("://([^/?#]*)([^?#]*)([^#]*)", url or "")
    host, path, query = (
        (parts[1].encode().lower().decode(), parts[2], parts[3])
        if parts
        else ("", "", "")
    )
    matching_rules = [
        (len(site + path_prefix), action == "block", site + path_prefix, action)
        for action, site, path_prefix in sites
        if f".{host}".endswith(f".{site}") and path.startswith(path_prefix)
    ]
    _, _, rule, verdict = max(matching_rules, default=[None] * 4)
    actions = {
        action
        for action, pattern in patterns
        if matches_pattern(pattern, host + path + query)
    }
    return dict(
        host=host,
        path=path,
        rule=rule,
        verdict=verdict or ("block" if actions == {"block"} else "allow"),
    )


def assert_verdicts_match(df, urls: dict, sites, patterns) -> None:
    assert_native_plan(df)
    actual = index_by_id(
        df,
        lambda row: {name: row[name] for name in ("host", "path", "rule", "verdict")},
        "page_id",
    )
    assert actual == {
        page_id: reference_verdict(url, sites, patterns)
        for page_id, url in urls.items()
    }


def test_job_matches_brute_force_reference(spark, sample_dir, tmp_path):
    urls = pq.read_table(Path(sample_dir) / "pages.parquet")["url"].to_pylist()
    urls = dict(enumerate(urls + EDGE_CASE_URLS * 2))
    pq.write_table(
        make_dataframe(spark, urls.items(), URL_SCHEMA).toArrow(),
        tmp_path / "pages.parquet",
    )
    patterns = [("block", pattern) for pattern in url_filter.BLOCKED_PATTERNS]
    patterns += [("allow", pattern) for pattern in url_filter.ALLOWED_PATTERNS]
    assert_verdicts_match(
        jobs.url_verdicts(spark, str(tmp_path)), urls, jobs.SITE_RULES, patterns
    )


def test_random_rules_match_brute_force_reference(spark):
    rng = random.Random(0)
    words = "ad ads bad news shop Shop x1 de".split()

    def join_random_words(separators: str, count: int) -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(count)
        )[:-1]

    urls = {
        n: f"http://{join_random_words('..-', 3)}/{join_random_words('//?=.', rng.randint(1, 4))}"
        for n in range(1500)
    }
    sites = [
        (
            rng.choice(["allow", "block"]),
            join_random_words(".", 2).lower(),
            "/" + join_random_words("/", 1)[:2],
        )
        for _ in range(60)
    ]
    patterns = [
        (
            action,
            rng.choice(["", "|", "||", "^", "/"])
            + join_random_words("./^*=", 2)
            + rng.choice(["", "|", "^", "."]),
        )
        for action in ["block"] * 40 + ["allow"] * 10
    ]
    invalid_sites = [("block", None, "/"), (None, "de", "/")]
    invalid_patterns = [("block", None), ("block", ""), ("?", "a")]
    rules = compile_site_rules(
        make_dataframe(
            spark, sites * 2 + invalid_sites, "action string, host string, path string"
        )
    )
    rules = rules.unionByName(
        compile_pattern_rules(
            make_dataframe(
                spark, patterns + invalid_patterns, "action string, pattern string"
            )
        )
    )
    pages = make_dataframe(spark, urls.items(), URL_SCHEMA).withColumns(
        {name: lit(1) for name in ("host", "target", "row")}
    )
    assert_verdicts_match(classify_urls(pages, rules), urls, sites, patterns)


def test_loads_blocklist_files_and_applies_only_host_anchored_exceptions(
    spark, tmp_path
):
    # All hosts and blocklists are synthetic.
    blocklists = {
        "hosts": "# comment.example\n127.0.0.1 localhost\n0.0.0.0 one.example  two.example # remark\n",
        "domains.txt": "Three.example\r\n\r\n",
        "filters.txt": "[Adblock]\n! /news/\n||four.example^\n/promo/*.gif|\nfine.example##.ad\n"
        "||fine.example^$script\n@@||ok.four.example^\n@@||one.example/docs/\n@@/free-pass/\n",
    }
    blocked = [
        "spam.example.com/casino/",
        "spam.example.com/casino/?x=.edu/",
        "spam.example.com/a.gov/casino/",
    ]
    blocked += [
        "x.edu@spam.example.com/",
        "spam.edu.example.com/",
        "spam.example.com\\.edu/",
        "spam.example:1.edu/",
    ]
    blocked += [
        "one.example",
        "u@www.two.example:8080/",
        "three.example./",
        "four.example/?u=ok.four.example/",
    ]
    blocked += [
        "one.example/x/one.example/docs/",
        "one.example/free-pass/",
        "fine.example/promo/a.gif",
    ]
    allowed = [
        "math.some.edu/casino/",
        "u@some.gov:443/casino/",
        "www.ok.four.example/",
        "one.example/docs/a",
    ]
    allowed += [
        "fine.example/news/",
        "comment.example/",
        "anyone.example/",
        "four.example.org/",
        "localhost/",
    ]
    (tmp_path / "lists").mkdir()
    for name, text in blocklists.items():
        (tmp_path / "lists" / name).write_text(text)
    urls = dict(enumerate(blocked + allowed))
    pages = make_dataframe(
        spark, [(page_id, f"http://{url}") for page_id, url in urls.items()], URL_SCHEMA
    )
    pq.write_table(pages.toArrow(), tmp_path / "pages.parquet")
    actual = jobs.url_verdicts(spark, str(tmp_path), f"{tmp_path}/lists").collect()
    expected = dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")
    assert {urls[row.page_id]: row.verdict for row in actual} == expected


def test_rule_is_indexed_by_rarest_complete_token(spark):
    patterns = ["||www.rare.com/", "/banner/*/common^", "partial", "rare*.com/"]
    rules = compile_pattern_rules(
        make_dataframe(
            spark,
            [("block", pattern) for pattern in patterns],
            "action string, pattern string",
        )
    )
    tokens = make_dataframe(
        spark,
        [(token,) for token in ["www", "com", "common"] * 5 + ["rare"]],
        "token string",
    )
    actual = index_by_id(index_rules(rules, tokens), lambda row: row["token"], "name")
    assert actual == dict(zip(patterns, ["rare", "banner", "", "com"]))


def test_empty_tables(spark):
    rules = compile_pattern_rules(
        make_dataframe(spark, [], "action string, pattern string")
    )
    assert classify_urls(make_dataframe(spark, [], URL_SCHEMA), rules).isEmpty()
    assert (
        classify_urls(
            make_dataframe(spark, [(None, "http://a/")], URL_SCHEMA),
            rules,
            default="block",
        )
        .first()
        .verdict
        == "block"
    )
