"""Match URLs against allowlists and blocklists of any size, using a sort-merge range join in the DataFrame API.

With its labels reversed, a host is a prefix of all its subdomains, and the keys that share a prefix form
an interval. Rules and URLs are sorted together and scanned twice: once to find each URL's host and parent
domains that have rules, and once to find the longest matching path on each of them. Neither side is
broadcast, and the URLs of a skewed host are distributed across as many tasks as needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawlake.frames import max_row_per_key, skew_join, union_all
from flawlake.functions.basics import ascii_lower
from flawlake.functions.bitmaps import WORD_BITS, bit_mask, has_bit, word_index
from flawlake.llm.documents import split_by_bloom_filter, text_or_empty
from flawlake.operators.scans import split_into_blocks, with_running_aggregates
from flawlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys that start with the prefix.
_INTERVAL_END = b"\xff"


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default_verdict: str = ALLOW
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` in ``url`` to the next ``/``, ``?`` or ``#``. It is ASCII-lowercased and
    includes any port. The path continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches by path prefix on its host and
    all subdomains. The longest rule wins, with ties going to the longer host, then to ``block``. A rule with
    a null host or verdict is ignored, and one without a path matches every path. If no rule matches,
    ``rule`` is null and the verdict is ``default_verdict``. Null and duplicate IDs are preserved.
    """
    rules = materialize(_build_keyed_rules(rules), "rules")
    urls = materialize(_parse_urls(pages), "addresses")
    host_matches = _match_prefixes(
        urls.withColumn("key", _reversed_host_key(F.col("host"))),
        rules.select("host_key").distinct(),
    )
    candidates = host_matches.withColumn("host_key", F.explode_outer("stack")).drop(
        "stack"
    )
    path_matches = _match_prefixes(
        candidates.withColumn("key", _rule_key(F.col("host_key"), F.col("path"))),
        rules.select("rule_key"),
    )
    best_matches = max_row_per_key(
        path_matches.withColumn("rule_key", F.try_element_at("stack", F.lit(-1))),
        ["row"],
        [F.length(F.col("rule_key").cast("string")), F.length("host_key")],
        ["page_id", "host", "path", "rule_key"],
    )
    verdict = F.coalesce("verdict", F.lit(default_verdict)).alias("verdict")
    return skew_join(best_matches, rules, ["rule_key"], "left").select(
        "page_id", "host", "path", "rule", verdict
    )


def drop_blocked_pages(
    pages: DataFrame, rules: DataFrame, default_verdict: str = ALLOW
) -> DataFrame:
    """Drop pages whose ``url`` is blocked by ``evaluate_urls``. Other rows, including duplicates, are unchanged.

    Each distinct URL is evaluated once, and only potentially blocked pages are shuffled.
    """
    url_key = F.struct(
        text_or_empty("url").alias("url"),
        F.xxhash64(text_or_empty("url")).alias("mark"),
    )
    verdicts = evaluate_urls(
        pages.select("url").distinct().withColumn("page_id", url_key),
        rules,
        default_verdict,
    )
    blocked_keys = materialize(
        verdicts.filter(F.col("verdict") == BLOCK).select(
            F.col("page_id").alias("key")
        ),
        "blocked",
    )
    candidates, allowed = split_by_bloom_filter(
        pages.select(url_key.alias("key"), F.struct("*").alias("row")), blocked_keys
    )
    return allowed.unionByName(
        skew_join(candidates, blocked_keys, ["key"], "left_anti")
    ).select("row.*")


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    row_id = F.monotonically_increasing_id()
    return pages.select(
        row_id.alias("row"),
        "page_id",
        ascii_lower(host).alias("host"),
        path.alias("path"),
    )


def _build_keyed_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = text_or_empty("path")
    keys = [
        _reversed_host_key(host).alias("host_key"),
        _rule_key(_reversed_host_key(host), path).alias("rule_key"),
    ]
    strictest_verdict = F.max_by(
        "verdict", F.struct(F.col("verdict") == BLOCK, "verdict")
    ).alias("verdict")
    return (
        rules.dropna(subset=["host", "verdict"])
        .groupBy(*keys, F.concat(host, path).alias("rule"))
        .agg(strictest_verdict)
    )


def _reversed_host_key(host: Column) -> Column:
    """Map ``www.example.com`` to ``com.example.www.``. The trailing dot stops ``com.example`` matching ``com.examples``."""
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")
    ).cast("binary")


def _rule_key(host_key: Column, path: Column) -> Column:
    return F.concat(host_key, F.lit(b"/"), path.cast("binary"))


def _match_prefixes(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Replace each row's ``key`` with a ``stack`` of its distinct matching prefixes, shortest first.

    A sweep line pushes each prefix at the start of its interval and pops it at the end. Open intervals
    are nested, so their prefixes differ in length and the stack can be stored as a bitmap with one bit per
    distinct prefix length. Each push or pop toggles a bit, so a block can derive its initial stack from
    the preceding blocks with a running XOR.
    """
    prefixes = prefixes.toDF("key")
    lengths = sorted(
        length for (length,) in prefixes.select(F.length("key")).distinct().collect()
    ) or [0]
    bit_index = F.array_position(F.lit(lengths), F.length("key")) - 1
    word_indices = range(math.ceil(len(lengths) / WORD_BITS))
    toggle_masks = {
        f"open_{word}": F.when(word_index(bit_index) == word, bit_mask(bit_index))
        for word in word_indices
    }
    interval = F.array("key", F.concat("key", F.lit(_INTERVAL_END)))
    endpoints = prefixes.withColumns(toggle_masks).withColumn(
        "key", F.explode(interval)
    )
    # Endpoints have a null row ID and sort first, so an interval opens before any row whose key equals its start.
    sort_keys = ["key", "row"]
    blocks = split_into_blocks(union_all([df, endpoints]), [], sort_keys)
    with_bitmaps = with_running_aggregates(
        blocks, [], sort_keys, dict.fromkeys(toggle_masks, F.bit_xor)
    ).filter(F.col("row").isNotNull())
    matched_lengths = F.filter(
        F.lit(lengths), lambda _, i: has_bit(F.array(*toggle_masks), i)
    )
    stack = F.transform(
        matched_lengths, lambda length: F.substring("key", F.lit(1), length)
    )
    return with_bitmaps.select(
        *[name for name in df.columns if name != "key"], stack.alias("stack")
    )
