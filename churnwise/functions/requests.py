"""Scoring requests: JSON payload parsing and the serving feature rules.

Payloads are parsed once into Spark's VARIANT type, which keeps each value's
JSON type, so a number, a numeric string, a boolean and an array can be told
apart without leaving the JVM.  Keys match exactly ('Tenure' is not
'tenure'); unknown keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.numeric import DECIMAL_PATTERN, INTEGER_PATTERN

DOUBLE_FIELDS = ["tenure", "monthly_charges", "total_charges"]
INT_FIELDS = ["contract_ordinal", "senior_citizen", "partner", "dependents", "phone_service",
              "paperless_billing"]
NUMERIC_FIELDS = DOUBLE_FIELDS + INT_FIELDS
TEXT_FIELDS = ["gender", "multiple_lines", "internet_service", "payment_method",
               "online_security", "online_backup", "device_protection", "tech_support",
               "streaming_tv", "streaming_movies"]
ADDON_FIELDS = ["online_security", "online_backup", "device_protection", "tech_support",
                "streaming_tv", "streaming_movies"]
# Nominal fields that become dummies '<field>_<value>' (tenure_group is derived).
DUMMY_FIELDS = ["gender", "multiple_lines", "internet_service", "online_security",
                "online_backup", "device_protection", "tech_support", "streaming_tv",
                "streaming_movies", "payment_method"]
# Text values of an add-on that count it as subscribed, compared lower-cased.
ADDON_TRUE = ["yes", "1", "true"]
# Text values of tech support that count as no support, compared lower-cased.
NO_SUPPORT = ["no", "0"]
RISKY_PAYMENTS = ["Electronic check", "Mailed check"]



def parse_payload(payload: Column) -> Column:
    """The payload as a VARIANT; NULL when NULL or not valid JSON.

    A key that an object repeats is valid JSON; its last value counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(payload)


def _get(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _kind(e: Column) -> Column:
    """JSON type of a VARIANT value: 'STRING', 'BOOLEAN', 'NULL', 'ARRAY',
    'OBJECT' or 'NUMBER'; NULL when absent."""
    t = F.schema_of_variant(e)
    return (F.when(t == "STRING", "STRING").when(t == "BOOLEAN", "BOOLEAN")
            .when(t == "VOID", "NULL").when(t.startswith("ARRAY"), "ARRAY")
            .when(t.startswith("OBJECT"), "OBJECT").when(t.isNotNull(), "NUMBER"))


def _as_text(e: Column) -> Column:
    return F.try_variant_get(e, "$", "string")


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)


def _typed(e: Column, kind: Column, integral: bool) -> tuple[Column, Column]:
    target = "int" if integral else "double"
    text = F.regexp_replace(_as_text(e), r"^\s+|\s+$", "")
    pattern = INTEGER_PATTERN if integral else DECIMAL_PATTERN
    value = (
        F.when(e.isNull() | F.is_variant_null(e), F.lit(0.0))
        .when(kind == "BOOLEAN", F.when(F.try_variant_get(e, "$", "boolean"), 1.0).otherwise(0.0))
        .when(kind == "NUMBER", _finite(F.try_variant_get(e, "$", "double")))
        .when(kind == "STRING", _finite(F.when(text.rlike(pattern), text.try_cast("double"))))
    )
    typed = value.try_cast("long").try_cast(target) if integral else value
    return typed, typed.isNull()





def parse_frame(requests: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds the nine parsed numbers, the text fields and ``error``.

    Parsing runs in stages (payload to VARIANT, VARIANT to one VARIANT per
    field, fields to typed values, then the error) so each value is computed
    once and every later expression reads a column; the optimizer does not
    re-inline a costly expression that is used more than once.
    """
    staged = requests.withColumn("_v", parse_payload(F.col(payload)))
    v = F.col("_v")
    staged = staged.withColumns({
        "_is_object": F.coalesce(_kind(v) == "OBJECT", F.lit(False)),
        "_v_null": v.isNull(),
        **{f"_e_{f}": _get(v, f) for f in NUMERIC_FIELDS + TEXT_FIELDS},
    }).drop("_v")
    staged = staged.withColumns({f"_k_{f}": _kind(F.col(f"_e_{f}"))
                                 for f in NUMERIC_FIELDS + TEXT_FIELDS})
    fields = {}
    for f in NUMERIC_FIELDS:
        val, bad = _typed(F.col(f"_e_{f}"), F.col(f"_k_{f}"), integral=f in INT_FIELDS)
        fields[f"_{f}"] = val
    for f in TEXT_FIELDS:
        e = F.col(f"_e_{f}")
        fields[f"_{f}_text"] = F.when(~F.is_variant_null(e), _as_text(e))
        fields[f"_{f}_str"] = F.when(F.col(f"_k_{f}") == "STRING", _as_text(e))
    staged = staged.withColumns(fields).drop(
        *[f"_e_{f}" for f in NUMERIC_FIELDS + TEXT_FIELDS],
        *[f"_k_{f}" for f in NUMERIC_FIELDS + TEXT_FIELDS])
    bad_list = F.concat_ws(", ", *[F.when(F.col(f"_{f}").isNull(), F.lit(f)) for f in NUMERIC_FIELDS])
    error = (F.when(F.col("_v_null"), F.lit("payload is missing or not valid JSON"))
             .when(~F.col("_is_object"), F.lit("payload is not a JSON object"))
             .when(bad_list != "", F.concat(F.lit("unparsable value for: "), bad_list)))
    staged = staged.withColumn("error", error)
    return staged.withColumns({f: F.when(F.col("error").isNull(), F.col(f"_{f}"))
                               for f in NUMERIC_FIELDS})



def serving_feature_frame(parsed: DataFrame, names: list[str]) -> DataFrame:
    """Adds ``features`` (array<double> in ``names`` order; NULL on error).

    The nine numbers pass through.  ``tenure_group`` clamps;
    ``total_services`` counts add-ons whose text, lower-cased, is yes, 1 or
    true; the spend ratio is total over tenure when tenure > 0, else the
    monthly charge; the combined flag needs tenure < 12, contract code 0 and
    tech support 'no' or '0' (absent or null meaning 'No'); the payment flag
    needs an exact method name.  A dummy '<field>_<value>' is 1 only when that
    exact name is in ``names``.
    """
    tenure, monthly, total = F.col("tenure"), F.col("monthly_charges"), F.col("total_charges")
    tech = F.coalesce(F.col("_tech_support_text"), F.lit("No"))
    services = F.lit(0)
    for f in ADDON_FIELDS:
        services = services + F.when(F.lower(F.col(f"_{f}_text")).isin(*ADDON_TRUE), 1).otherwise(0)
    derived = {
        "total_services": services.cast("double"),
        "avg_monthly_spend_ratio": F.when(tenure > 0, total / tenure).otherwise(monthly),
        "combined_risk_flag": F.when((tenure < 12) & (F.col("contract_ordinal") == 0)
                                     & F.lower(tech).isin(*NO_SUPPORT), 1.0).otherwise(0.0),
        "payment_risk_flag": F.when(F.col("_payment_method_str").isin(*RISKY_PAYMENTS), 1.0)
        .otherwise(0.0),
    }
    for f in NUMERIC_FIELDS:
        derived[f] = F.col(f).cast("double")
    sources = {f: F.col(f"_{f}_str") for f in DUMMY_FIELDS}
    sources["tenure_group"] = F.col("_tenure_group")
    staged = parsed.withColumn(
        "_tenure_group", F.when(tenure <= 12, "0-12").when(tenure <= 24, "13-24")
        .when(tenure <= 48, "25-48").otherwise("49+"))
    cols = []
    for n in names:
        if n in derived:
            cols.append(F.coalesce(derived[n], F.lit(0.0)))
            continue
        hit = None
        for f, src in sources.items():
            if n.startswith(f + "_"):
                cond = src == n[len(f) + 1:]
                hit = cond if hit is None else hit | cond
        cols.append(F.when(hit, 1.0).otherwise(0.0) if hit is not None else F.lit(0.0))
    return staged.withColumn("features", F.when(F.col("error").isNull(), F.array(*cols))) \
        .drop("_tenure_group")
