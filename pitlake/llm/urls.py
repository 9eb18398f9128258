"""URL filtering: explicit rules first, and gradient-boosted trees on lexical features for all other addresses.

Features, training and scoring use only built-in functions. A null URL counts as an empty one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.llm.boosting import BoostedTrees, fit_boosted_trees
from pitlake.llm.frames import prepare_join_side, lower_ascii, text_or_empty
from pitlake.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Words that commonly mark the host of a spam site.
SPAM_WORDS = (
    "casino",
    "cheap",
    "jackpot",
    "payday",
    "pills",
    "porn",
    "replica",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# A suffix's block rate starts from this many imagined examples, half of them blocked.
_PRIOR_WEIGHT = 20


class UrlRule(NamedTuple):
    """Applies to ``host`` and all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """``suffixes`` holds the statistics of each top-level domain among the labelled URLs."""

    trees: BoostedTrees
    suffixes: DataFrame


def extract_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    return lower_ascii(F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 2)


def label_urls(
    pages: DataFrame, rules: Sequence[UrlRule], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Training examples where no hand-made labels exist: each ``url``, and whether it is ``blocked``.

    A rule that fits decides. Any other address counts as allowed, unless its host has one of ``spam_words``.
    """
    is_spam = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(spam_words)).cast("array<string>")
    )
    return _parse_urls(pages).select(
        "url",
        F.coalesce(_longest_matching_rule(rules)["verdict"] == BLOCK, is_spam).alias(
            "blocked"
        ),
    )


def train_url_model(labelled: DataFrame, trees: int = 12, depth: int = 3) -> UrlModel:
    """Fit to all rows of ``url`` and ``blocked``. Null labels are left out; without any, the model allows all."""
    parsed = _parse_urls(
        labelled.filter("blocked IS NOT NULL"),
        F.col("blocked").cast("boolean").alias("label"),
    )
    lexical = _build_lexical_features()
    examples = materialize(
        parsed.withColumns(lexical).select("label", "suffix", *lexical)
    )
    rate = (F.count_if("label") + _PRIOR_WEIGHT / 2) / (F.count("*") + _PRIOR_WEIGHT)
    suffixes = prepare_join_side(
        examples.groupBy("suffix").agg(
            F.count("*").alias("suffix_urls"), rate.alias("suffix_rate")
        )
    )
    features = [*lexical, "suffix_urls", "suffix_rate"]
    return UrlModel(
        fit_boosted_trees(
            _with_suffix_statistics(examples, suffixes), features, trees, depth
        ),
        suffixes,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_probability``.

    The longest rule that fits decides, and between equally long ones a block. Where none fits, ``rule`` is null and a
    probability above ``threshold`` blocks.
    """
    featured = _with_suffix_statistics(
        _parse_urls(pages, "page_id").withColumns(_build_lexical_features()),
        model.suffixes,
    )
    scored = featured.withColumns(
        {
            "rule": _longest_matching_rule(rules),
            "block_probability": model.trees.probability(),
        }
    )
    predicted = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("rule.verdict", predicted).alias("verdict")
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        verdict,
        "block_probability",
    )


def _parse_urls(pages: DataFrame, *kept: Column | str) -> DataFrame:
    parts = (
        text_or_empty("url").alias("url"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    suffix = F.substring_index(F.substring_index("host", ".", -1), ":", 1)
    return pages.select(*kept, *parts).withColumn("suffix", suffix)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    dotted = F.concat(F.lit("."), "host")
    choices = [
        F.when(
            dotted.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return F.coalesce(
        *choices, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _build_lexical_features() -> dict[str, Column]:
    length = F.length("url")

    def add_surprise(total: Column, character: Column) -> Column:
        share = 1 - F.length(F.replace("url", character)) / length
        return total - share * F.log2(share)

    entropy = F.aggregate(
        F.array_distinct(F.split("url", "")), F.lit(0.0), add_surprise
    )
    return {
        "url_length": length,
        "host_length": F.length("host"),
        "host_depth": F.regexp_count("host", F.lit(r"[^.]+")),
        "host_hyphens": F.regexp_count("host", F.lit("-")),
        "path_depth": F.regexp_count("path", F.lit(r"[^/]+")),
        "digit_ratio": F.regexp_count("url", F.lit("[0-9]"))
        / F.greatest(length, F.lit(1)),
        "entropy": F.zeroifnull(F.when(length > 0, F.round(entropy, 9))),
        "parameters": F.regexp_count(
            F.regexp_extract("url", _URL_PARTS_PATTERN, 3), F.lit("[^&]+")
        ),
        "suffix_length": F.length("suffix"),
        "extension_length": F.length(F.regexp_extract("path", r"\.([^./]*+)$", 1)),
    }


def _with_suffix_statistics(rows: DataFrame, suffixes: DataFrame) -> DataFrame:
    return rows.join(suffixes, "suffix", "left").fillna(
        {"suffix_urls": 0, "suffix_rate": 0.5}
    )
