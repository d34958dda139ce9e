"""Column expressions shared by the jobs: price amounts, product types,
rating bins, group keys and text folding.  All but text folding are built-in
Spark expressions, so they stay inside whole-stage code generation."""

from dealscope.functions.classify import (DEFAULT_RULES, ProductRule, keyword_table,
                                          product_type)
from dealscope.functions.keys import group_key
from dealscope.functions.prices import price_amount, price_is_present
from dealscope.functions.ratings import rating_bin

__all__ = ["DEFAULT_RULES", "ProductRule", "keyword_table", "product_type", "group_key",
           "price_amount", "price_is_present", "rating_bin"]
