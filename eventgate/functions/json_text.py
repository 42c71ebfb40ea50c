"""Reading JSON texts whose writers can be careless: each field by itself, nothing but one whole object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def object_fields(text: Column, fields: str) -> Column:
    """The named fields of a JSON object as a struct; null unless the text is exactly one object.

    ``fields`` declares them, as in ``"a variant, b map<string, variant>"``. A field that is
    missing or cannot be read is null and takes no other with it; of a repeated name the last counts.
    """
    # The parser stops after the first value. Text after it breaks the array or the object put around it here.
    in_object = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"v struct<{fields}>", STRICT)["v"]
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<v: variant>>", STRICT)
    return F.when(in_array.isNotNull(), in_object)
