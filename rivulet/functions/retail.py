"""Retail expressions: card mask, purchase amount, reward points."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MASK_PREFIX = "xxxx-xxxx-xxxx-"
MASK_SHORT = "xxx"


def mask_card(card: Column) -> Column:
    """Split the card at every '-' (empty pieces at the end dropped); with four or
    more pieces show only the fourth after ``xxxx-xxxx-xxxx-``, else ``xxx``.
    Null and '' give ``xxx``; masking a masked value changes nothing."""
    parts = F.split(F.regexp_replace(card, "-+$", ""), "-", -1)
    return F.when(card.isNotNull() & (F.size(parts) >= 4),
                  F.concat(F.lit(MASK_PREFIX), F.get(parts, 3))).otherwise(F.lit(MASK_SHORT))


def mask_card_text(card: str | None) -> str:
    """The same mask as ordinary Python code."""
    if card is None:
        return MASK_SHORT
    parts = card.rstrip("-").split("-")
    return MASK_PREFIX + parts[3] if len(parts) >= 4 else MASK_SHORT


@F.pandas_udf(T.StringType())
def mask_card_udf(cards: pd.Series) -> pd.Series:
    """Arrow-batched wrapper of ``mask_card_text`` for user-code pipelines."""
    return cards.map(lambda c: mask_card_text(None if c is None or (isinstance(c, float) and c != c) else c))


def amount(price: Column, quantity: Column) -> Column:
    return price * quantity


def reward_points(price: Column, quantity: Column) -> Column:
    """Purchase total truncated toward zero, as a 64-bit whole number; null where it exceeds 64 bits."""
    return amount(price, quantity).try_cast("long")
