"""Bring the extract's categories to their declared spellings.

A value matches a declared one if both are equal after outer spaces, tabs and
line breaks are removed and A-Z is read in lower case.  Other letters are left
alone, so the result does not depend on a locale.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.sources.schemas import EXTRACT

YES_NO = ["Yes", "No"]
ADDON = [*YES_NO, "No internet service"]

#: The declared values of the extract's text columns that hold a category.
CATEGORIES = {
    "gender": ["Female", "Male"],
    "Partner": YES_NO,
    "Dependents": YES_NO,
    "PhoneService": YES_NO,
    "MultipleLines": [*YES_NO, "No phone service"],
    "InternetService": ["DSL", "Fiber optic", "No"],
    "OnlineSecurity": ADDON,
    "OnlineBackup": ADDON,
    "DeviceProtection": ADDON,
    "TechSupport": ADDON,
    "StreamingTV": ADDON,
    "StreamingMovies": ADDON,
    "Contract": ["Month-to-month", "One year", "Two year"],
    "PaperlessBilling": YES_NO,
    "PaymentMethod": ["Electronic check", "Mailed check", "Bank transfer (automatic)", "Credit card (automatic)"],
    "Churn": YES_NO,
}


def declared_value(text: Column, declared: list[str]) -> Column:
    """The declared value that ``text`` spells, or NULL."""
    folded = F.translate(F.btrim(text, F.lit(" \t\r\n")), string.ascii_uppercase, string.ascii_lowercase)
    spellings = F.create_map(*[F.lit(v) for value in declared for v in (value.lower(), value)])
    return F.try_element_at(spellings, folded)


def clean_categories(extract: DataFrame) -> DataFrame:
    """The extract with declared values only, and ``unknown_columns``: the columns that held another one.

    Unknown values, empty text included, become NULL.  A NULL is not unknown.
    All other columns stay as they are.
    """
    cleaned = {c: declared_value(F.col(c), declared) for c, declared in CATEGORIES.items()}
    unknown = F.array_compact(F.array(*[F.when(F.col(c).isNotNull() & cleaned[c].isNull(), F.lit(c))
                                        for c in EXTRACT.names if c in CATEGORIES]))
    return extract.withColumns({**cleaned, "unknown_columns": unknown})
