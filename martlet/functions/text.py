"""Text normalisation for customer identity columns."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.exprs import col, trim_ws


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form (composed accents); Spark has no built-in for it.

    Arrow-batched; rows that are already NFC (the vast majority) are returned
    as they are after a cheap check.
    """
    def one(v):
        if v is None or unicodedata.is_normalized("NFC", v):
            return v
        return unicodedata.normalize("NFC", v)
    return values.map(one)


def normalize_email(email: str | Column = "email") -> Column:
    """Trimmed, lower-cased email; null stays null."""
    return F.lower(trim_ws(email))


def email_is_valid(normalized: str | Column) -> Column:
    """Exactly one '@' with text on both sides, no white space, and a domain
    holding a dot that is neither its first nor its last character.
    Null for a null email."""
    e = col(normalized)
    domain = F.substring_index(e, "@", -1)
    ok = (e.rlike(r"^[^@]+@[^@]+$") & ~e.rlike(r"(?U)\s") & domain.rlike(r"^.+\..+$"))
    return F.when(e.isNull(), F.lit(None).cast("boolean")).otherwise(ok)


def email_domain(normalized: str | Column) -> Column:
    e = col(normalized)
    return F.when(email_is_valid(e), F.substring_index(e, "@", -1))


def normalize_name(name: str | Column = "customer_name") -> Column:
    """Trimmed, inner white space collapsed to one space, NFC; case kept."""
    collapsed = F.regexp_replace(trim_ws(name), r"(?U)\s+", " ")
    return nfc(collapsed)
