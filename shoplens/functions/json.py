"""JSON helpers on Spark's VARIANT type.

Wire messages are JSON text whose members may have the wrong JSON type
(a quoted number, a truncated object, a bare string).  Parsing once into a
VARIANT lets every rule ask for a member's exact JSON type and value on the
JVM side, without a Python UDF and without guessing from text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Type names reported by schema_of_variant for a JSON scalar.
INTEGER = "BIGINT"
STRING = "STRING"
BOOLEAN = "BOOLEAN"
NULL = "VOID"

_FRACTION = r"^-?[0-9]+(\.[0-9]+(E-?[0-9]+)?|E-?[0-9]+)\z"
_OBJECT_START = r"^[ \t\r\n]*\{"
_ARRAY_START = r"^[ \t\r\n]*\["


def parse(text: Column) -> Column:
    """VARIANT of the JSON text, or null when the text is not valid JSON."""
    return F.try_parse_json(text)


def with_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus ``columns``, each evaluated exactly once per row.

    Filters on plain columns would be pushed below the projection and inline
    their expressions once per use.  Generating the values through a
    one-element ``inline`` keeps them single columns: the optimizer does not
    push predicates on generated columns below the generator.  It also keeps
    the code that Spark generates in several methods; the JVM never compiles
    one of more than 8000 bytes, and such a method is many times slower.
    """
    return df.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))


def with_parsed(df: DataFrame, text: Column, name: str) -> DataFrame:
    """``df`` plus column ``name``: the VARIANT of ``text``, parsed exactly once per row."""
    return with_once(df, **{name: parse(text)})


def is_object(text: Column, parsed: Column) -> Column:
    """True when the text parsed and its top level is a JSON object."""
    return parsed.isNotNull() & text.rlike(_OBJECT_START)


def member(parsed: Column, name: str) -> Column:
    """The member as a VARIANT; null when absent (a JSON null stays a variant null)."""
    return F.variant_get(parsed, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """JSON type of a VARIANT value: BIGINT, STRING, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>, DECIMAL(..)."""
    return F.schema_of_variant(value)


def is_kind(parsed: Column, name: str, type_name: str) -> Column:
    """True when the member is present with exactly that JSON type."""
    return F.coalesce(kind(member(parsed, name)) == F.lit(type_name), F.lit(False))


def is_array(parsed: Column, name: str) -> Column:
    return F.coalesce(kind(member(parsed, name)).startswith("ARRAY"), F.lit(False))


def text(parsed: Column, name: str, source: Column | None = None) -> Column:
    """Member as text: strings unchanged, numbers as their decimal text; null if absent or JSON null.

    A VARIANT keeps the value of a fractional number, not its digits (``1.50``
    reads as ``1.5``).  ``source``, the JSON text that was parsed, gives them back.
    Only fractional values look there: the outer condition stands alone, as Spark
    evaluates both sides of an ``&`` that repeats a later branch for every row.
    """
    value = F.variant_get(parsed, f"$.{name}", "string")
    if source is None:
        return value
    digits = F.regexp_extract(source, rf'(?s).*"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    same = digits.try_cast("double") == value.try_cast("double")
    return F.when(value.rlike(_FRACTION), F.when(same, digits).otherwise(value)).otherwise(value)


def long_value(parsed: Column, name: str) -> Column:
    """Member as a long when it is a JSON integer, else null."""
    return F.when(is_kind(parsed, name, INTEGER), F.variant_get(parsed, f"$.{name}", "bigint"))
