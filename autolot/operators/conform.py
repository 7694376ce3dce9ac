"""Conform exported JSON lines to the 31-field listing record.

Each line is parsed once into a VARIANT; every field is read by its JSON type,
so an absent key (default), an explicit null (null) and a value that cannot be
converted (null plus a type error) stay distinguishable, all on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolot.functions.numbers import coerce_mileage, read_decimal, read_integer
from autolot.schema import LISTING_DEFAULTS, LISTING_FIELDS

_ISO_TS_RE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
              r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)?"
              r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$")

INT_FIELDS = {"cylinder_capacity", "year", "doors", "places", "fiscal_power"}
TRUE_TEXT = ["true", "1", "yes", "on", "t", "y"]
FALSE_TEXT = ["false", "0", "no", "off", "f", "n"]


def _field(v: Column, name: str) -> tuple[Column, Column, Column]:
    """(variant of the key, its JSON type, whether the key is present), read
    from the per-key columns that ``conform_lines`` extracts once."""
    x = F.col(f"_x_{name}")
    return x, F.col(f"_t_{name}"), x.isNotNull()


def _numeric(t: Column) -> Column:
    return t.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | t.startswith("DECIMAL")


def _convert(v: Column, name: str) -> tuple[Column, Column]:
    """(converted value, conversion failed) for one present, non-null key."""
    x, t, _ = _field(v, name)
    as_text = F.try_variant_get(x, "$", "string")
    as_double = F.try_variant_get(x, "$", "double")
    if name in INT_FIELDS:
        whole = _numeric(t) & (as_double == F.floor(as_double))
        value = (F.when(t == "BIGINT", F.try_variant_get(x, "$", "bigint"))
                 .when(whole, as_double.try_cast("bigint"))
                 .when(t == "STRING", read_integer(as_text)))
        return value, value.isNull()
    if name == "mileage_km":
        value = (F.when(_numeric(t), F.when(~F.isnan(as_double), as_double.try_cast("bigint")))
                 .when(t == "STRING", coerce_mileage(as_text)))
        return value, ~(_numeric(t) | (t == "STRING"))
    if name == "price_tnd":
        value = F.when(_numeric(t), as_double).when(t == "STRING", read_decimal(as_text))
        return value, value.isNull()
    if name == "negotiable":
        low = F.lower(F.trim(as_text))
        value = (F.when(t == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
                 .when((t == "STRING") & low.isin(TRUE_TEXT), F.lit(True))
                 .when((t == "STRING") & low.isin(FALSE_TEXT), F.lit(False))
                 .when((t == "BIGINT") & as_double.isin(0.0, 1.0), as_double == 1.0))
        return value, value.isNull()
    if name == "image_urls":
        ok = t.startswith("ARRAY<STRING") | (t == "ARRAY<VOID>")
        value = F.when(ok, F.try_variant_get(x, "$", "array<string>"))
        return value, value.isNull()
    if name in ("posted_at", "scraped_at"):
        text = F.trim(as_text)
        value = F.when((t == "STRING") & text.rlike(_ISO_TS_RE),
                       F.try_to_timestamp(F.regexp_replace(text, " ", "T")))
        return value, value.isNull()
    value = F.when(t == "STRING", as_text)
    return value, value.isNull()


def parse_object(line: Column) -> tuple[Column, Column]:
    """A line as a VARIANT, and whether it is corrupt: blank, cut short, with a leading
    byte-order mark, with a key given twice, or else not one JSON object."""
    # The parser stops after the first value, so the line is read as the first of two
    # list elements: only if it is one whole value does the other follow it.
    mark = F.xxhash64(line)
    pair = F.try_parse_json(F.concat(F.lit("["), line, F.lit(","), mark.cast("string"), F.lit("]")))
    v = F.try_variant_get(pair, "$[0]", "variant")
    whole = F.try_variant_get(pair, "$[1]", "bigint") == mark
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    return v, F.coalesce(line.startswith("\ufeff"), F.lit(False)) | ~F.coalesce(whole & is_object, F.lit(False))


def conform_lines(lines: DataFrame) -> DataFrame:
    """Parse ``path, line_no, line`` rows into listing fields.

    Adds ``corrupt`` (see ``parse_object``) and ``type_errors`` (fields whose present,
    non-null value could not be converted, in listing-field order).
    """
    v, corrupt = parse_object(F.col("line"))
    parsed = lines.select("path", "line_no", F.when(~corrupt, v).alias("_v"),
                          corrupt.alias("corrupt"))
    # Each key is extracted and typed once, in its own projection, so the
    # conversions below stay small expressions.
    keys = [F.variant_get("_v", f"$.{name}", "variant").alias(f"_x_{name}") for name, _ in LISTING_FIELDS]
    parsed = parsed.select("path", "line_no", "corrupt", *keys)
    parsed = parsed.select("*", *[F.schema_of_variant(f"_x_{name}").alias(f"_t_{name}")
                                  for name, _ in LISTING_FIELDS])
    v = None
    cols, errors = [], []
    for name, dtype in LISTING_FIELDS:
        x, _, present = _field(v, name)
        is_null = F.coalesce(F.is_variant_null(x), F.lit(False))
        value, failed = _convert(v, name)
        if name in LISTING_DEFAULTS:
            default = LISTING_DEFAULTS[name]
            default_col = (F.array().cast("array<string>") if isinstance(default, list)
                           else F.lit(default))
        else:
            default_col = F.lit(None)
        target = "bigint" if name in INT_FIELDS or name == "mileage_km" else dtype
        out = (F.when(~present, default_col).when(is_null, F.lit(None))
               .otherwise(value)).cast(target)
        cols.append(out.alias(name))
        errors.append(F.when(present & ~is_null & failed, F.lit(name)))
    return parsed.select("path", "line_no", "corrupt", *cols,
                         F.when(F.col("corrupt"), F.array().cast("array<string>"))
                         .otherwise(F.array_compact(F.array(*errors))).alias("type_errors"))
