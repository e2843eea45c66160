"""Typed access to JSON request bodies, kept inside the JVM.

Bodies are parsed once into a VARIANT with ``try_parse_json`` (NULL when the
text is not valid JSON, e.g. truncated), so field types can be tested exactly:
a JSON number and a numeric string are told apart, as the source handlers do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(body: Column | str = "body") -> Column:
    c = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(c)


def is_object(v: Column) -> Column:
    """True when the body parsed and is a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def field_type(v: Column, field: str) -> Column:
    """Variant type name of a field (``STRING``, ``BIGINT``, ``DECIMAL(3,1)``, ``VOID``, ...)."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def text(v: Column, field: str) -> Column:
    """A field as text: strings as given, numbers and booleans rendered; JSON null is NULL."""
    return F.try_variant_get(v, f"$.{field}", "string")


def string_field(v: Column, field: str) -> Column:
    """A field only when it is a JSON string; NULL otherwise."""
    return F.when(field_type(v, field) == "STRING", text(v, field))


def present(v: Column, field: str) -> Column:
    """True when the field exists and is not JSON null."""
    t = field_type(v, field)
    return t.isNotNull() & (t != "VOID")


def is_number(v: Column, field: str) -> Column:
    t = field_type(v, field)
    return F.coalesce(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                      | t.startswith("DECIMAL"), F.lit(False))


def boolean(v: Column, field: str) -> Column:
    return F.when(field_type(v, field) == "BOOLEAN", F.try_variant_get(v, f"$.{field}", "boolean"))


def bigint_array(v: Column, field: str) -> Column:
    return F.try_variant_get(v, f"$.{field}", "array<bigint>")
