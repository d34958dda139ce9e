"""Product type from ordered title keyword rules."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ProductRule:
    """A label given when the lower-cased title contains any ``include`` keyword
    and none of the ``exclude`` keywords."""
    label: str
    include: tuple[str, ...]
    exclude: tuple[str, ...] = ()


# Keyword rules for TV deals, tested in this order; the first match wins.
# Keywords are plain lower-case substrings ('%' is a literal character).
DEFAULT_RULES: tuple[ProductRule, ...] = (
    ProductRule("TV",
                ("fire tv", "smart tv", "google tv", "nanocell tv", "tvs", "roku tv", "series",
                 "uhd tv", "led tv", "hdr tv", "lcd tv", "hdtv", "outdoor tv"),
                ("stick", "tv cube")),
    ProductRule("Accessory",
                ("stick", "player", "mount", "movie screen", "projector screen", "cleaner kit",
                 "tv stand", "tv cube")),
    ProductRule("Mixed",
                ("products", "accessories", "% discount from", "deals from", "supplies", "kit",
                 "electronics")),
)


def _contains_any(text: Column, words: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(w) for w in words])


def product_type(title: Column | str, rules: tuple[ProductRule, ...] = DEFAULT_RULES) -> Column:
    """The label of the first rule the title meets, or null.

    Plain substring tests on the lower-cased title, without word boundaries:
    'Wall Mount for TVs' is a TV and 'Kitchen Radio' is Mixed.
    """
    title = F.col(title) if isinstance(title, str) else title
    lowered = F.lower(title)
    expr = None
    for rule in rules:
        cond = _contains_any(lowered, rule.include)
        if rule.exclude:
            cond = cond & ~_contains_any(lowered, rule.exclude)
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    return expr


def keyword_table(rules: tuple[ProductRule, ...] = DEFAULT_RULES) -> list[tuple[str, str]]:
    """(rule, keyword) pairs; exclusions are listed under '<label> exclusion'."""
    rows = []
    for rule in rules:
        rows += [(rule.label, k) for k in rule.include]
        rows += [(f"{rule.label} exclusion", k) for k in rule.exclude]
    return rows


def duckdb_product_type(col: str, rules: tuple[ProductRule, ...] = DEFAULT_RULES) -> str:
    """The rule chain as a DuckDB SQL expression, for reference queries."""
    def any_of(words):
        return "(" + " OR ".join(f"contains(lower({col}), '{w}')" for w in words) + ")"
    branches = []
    for rule in rules:
        cond = any_of(rule.include)
        if rule.exclude:
            cond += f" AND NOT {any_of(rule.exclude)}"
        branches.append(f"WHEN {cond} THEN '{rule.label}'")
    return "(CASE " + " ".join(branches) + " END)"
