"""Filter URLs against a large rule set, using an inverted index to minimize regex evaluations.

Each rule is indexed by its literal token that occurs in the fewest input URLs. A URL's tokens are then used to
look up its candidate rules. Matching requires no shuffle, so it is unaffected by host skew.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsledger.llm.frames import ascii_lower, with_struct_fields
from newsledger.llm.url_rules import ALLOW, TOKEN_PATTERN, UrlRule, lowered

# Cap the total rule text size because the rules are broadcast. This fits about two million rules.
MAX_RULE_BYTES = 64 << 20

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_NO_TOKEN = ""


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path`` and ``verdict`` (from the highest-ranked matching rule, or ``default``).

    The applied rule is reported in ``rule`` for site rules and in ``pattern`` for patterns. The host extends from
    the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path follows it, up to ``?`` or ``#``.

    A null URL is treated as empty, and a URL without ``://`` has an empty host and path. URLs are never truncated.
    Rows are evaluated independently, so null, tied and duplicate ids have no effect; empty input returns no rows.
    Other columns are preserved unless a result column overwrites them.
    """
    if sum(len(rule.text) for rule in rules) > MAX_RULE_BYTES:
        raise ValueError(
            f"the rules are longer than {MAX_RULE_BYTES} bytes; apply them in several steps"
        )
    url = F.coalesce(F.make_valid_utf8(F.col("url").cast("string")), F.lit(""))
    index = pages.sparkSession.sparkContext.broadcast(
        index_rules(rules, _count_urls_per_token(pages, url, rules))
    )

    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compile_regex = cache(lambda regex: re.compile(regex, re.DOTALL))

        def match_url(url: str, site: str) -> tuple:
            for _, text, verdict, regex, is_site in get_candidate_rules(
                index.value, url
            ):
                if compile_regex(regex).match(site if is_site else url):
                    return (text, verdict, None) if is_site else (None, verdict, text)
            return None, default, None

        result_type = pa.struct(
            {"rule": pa.string(), "verdict": pa.string(), "pattern": pa.string()}
        )
        for batch in batches:
            yield pa.array(
                [
                    match_url(lowered(row["url"]), row["site"])
                    for row in batch.to_pylist()
                ],
                result_type,
            )

    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
    match_udf = F.arrow_udf(
        match_batches, "rule string, verdict string, pattern string"
    ).asNondeterministic()
    return with_struct_fields(
        parsed,
        match_udf(F.struct(url.alias("url"), F.concat("host", "path").alias("site"))),
    )


def index_rules(
    rules: Sequence[UrlRule], url_counts: Mapping[str, int]
) -> dict[str, list[tuple]]:
    """Index each rule by its least frequent token, breaking ties by the fewest rules indexed so far."""
    index = defaultdict(list)
    for rule in rules:
        candidates = (
            (url_counts.get(token, 0), len(index.get(token, ())), token)
            for token in rule.tokens
        )
        token = min(candidates, default=[_NO_TOKEN])[-1]
        index[token].append(
            (rule.rank, rule.text, rule.verdict, rule.regex, rule.is_site)
        )
    return dict(index)


def get_candidate_rules(
    index: Mapping[str, list[tuple]], lowercase_url: str
) -> list[tuple]:
    """Look up candidate rules by the URL's tokens and return them in descending rank order."""
    tokens = {_NO_TOKEN, *re.findall(TOKEN_PATTERN, lowercase_url)}
    return sorted(
        (entry for token in tokens for entry in index.get(token, ())), reverse=True
    )


def _count_urls_per_token(
    pages: DataFrame, url: Column, rules: Sequence[UrlRule]
) -> dict[str, int]:
    """Count the URLs that contain each rule token."""
    rule_tokens = pa.table(
        {
            "token": pa.array(
                {token for rule in rules for token in rule.tokens}, pa.string()
            )
        }
    )
    url_tokens = F.array_distinct(
        F.regexp_extract_all(ascii_lower(url), F.lit(TOKEN_PATTERN), 0)
    )
    occurrences = pages.select(F.explode(url_tokens).alias("token"))
    matched = occurrences.join(
        F.broadcast(pages.sparkSession.createDataFrame(rule_tokens)),
        "token",
        "left_semi",
    )
    return dict(matched.groupBy("token").count().collect())
