"""Parsing of a registration request's JSON procedure list.

The list is a JSON array of objects with keys procedure_id, quantity,
actual_min, started_at ('YYYY-MM-DDTHH:MM:SS', local time), note and billed.
Elements are first split as raw JSON text so one bad element cannot void
the whole array, then each is parsed with every field as text and converted
with ``try_cast``: a value that is present but does not convert is an error
of that element, not a silent NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELDS_AS_TEXT = ("struct<procedure_id:string,quantity:string,actual_min:string,"
                   "started_at:string,note:string,billed:string>")
STARTED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def json_elements(text: Column) -> Column:
    """array<struct<raw, is_object>> of the elements, or NULL when ``text`` is not strictly one JSON array.

    Spark's JSON reader forgives single quotes and trailing text and can't tell
    a string from the object it spells. The text, wrapped as the only element of an
    array, is therefore parsed strictly as well, which also tells each element's type.
    """
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    objects = F.transform(F.try_variant_get(F.try_parse_json(wrapped), "$[0]", "array<variant>"),
                          lambda v: F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False)))
    return F.when((F.json_array_length(wrapped) == 1) & objects.isNotNull(), F.zip_with(
        F.from_json(text, "array<string>"), objects, lambda raw, is_object: F.struct(raw.alias("raw"), is_object.alias("is_object"))))


def _to_timestamp(text: Column) -> Column:
    """Local time from text, NULL when it does not parse. The validity test
    uses ``try_to_timestamp``; the value comes from ``to_timestamp_ntz`` so no
    time zone is involved."""
    fmt = F.lit(STARTED_AT_FORMAT)
    return F.when(F.try_to_timestamp(text, fmt).isNotNull(), F.to_timestamp_ntz(text, fmt))


def parse_element(element: Column) -> Column:
    """First stage: whether the element is an object, and its fields as text."""
    return F.struct(element["is_object"].alias("is_object"), F.from_json(element["raw"], _FIELDS_AS_TEXT).alias("obj"))


def typed_element(e: Column) -> Column:
    """Second stage: typed fields with the source defaults applied.

    Fields: id_ok (object with an integer procedure_id), procedure_id,
    quantity (absent/NULL -> 1), actual_min, started_at, note, billed
    (absent/NULL -> false), converted (every present field converted) and
    element_ok (both).
    """
    obj = e["obj"]
    ok_obj = e["is_object"]
    pid = obj["procedure_id"].try_cast("bigint")
    q = obj["quantity"].try_cast("int")
    a = obj["actual_min"].try_cast("int")
    s = _to_timestamp(obj["started_at"])
    b = obj["billed"].try_cast("boolean")
    converted = ((obj["quantity"].isNull() | q.isNotNull())
                 & (obj["actual_min"].isNull() | a.isNotNull())
                 & (obj["started_at"].isNull() | s.isNotNull())
                 & (obj["billed"].isNull() | b.isNotNull()))
    good = ok_obj & obj.isNotNull() & pid.isNotNull()
    nul = F.lit(None)
    return F.struct(
        good.alias("id_ok"),
        F.when(ok_obj, pid).alias("procedure_id"),
        F.when(ok_obj, F.coalesce(q, F.when(obj["quantity"].isNull(), F.lit(1)))).alias("quantity"),
        F.when(ok_obj, a).alias("actual_min"),
        F.when(ok_obj, s).alias("started_at"),
        F.when(ok_obj, obj["note"]).otherwise(nul.cast("string")).alias("note"),
        F.when(ok_obj, F.coalesce(b, F.when(obj["billed"].isNull(), F.lit(False)))).alias("billed"),
        F.coalesce(ok_obj & converted, F.lit(False)).alias("converted"),
        F.coalesce(good & converted, F.lit(False)).alias("element_ok"))


def parse_lines(text: Column) -> Column:
    """array<struct> of typed elements (see :func:`typed_element`), NULL if not an array.

    The two stages are separate ``transform`` passes so each element's JSON is
    parsed once and its fields are then read from the bound value.
    """
    return F.transform(F.transform(json_elements(text), parse_element), typed_element)


def procedure_list_json(lines, key: str = "request_id"):
    """One JSON procedure list per ``key`` from typed line rows (columns
    procedure_id, quantity, actual_min, started_at, note, billed), in
    ``position`` order when that column exists; NULL fields are left out, as
    a form would leave them out."""
    started = F.date_format("started_at", STARTED_AT_FORMAT)
    item = F.struct(F.col("procedure_id"), F.col("quantity"), F.col("actual_min"), started.alias("started_at"),
                    F.col("note"), F.col("billed"))
    order = F.col("position") if "position" in lines.columns else F.lit(0)
    grouped = lines.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(order.alias("__o"), item.alias("__i"))))
                                     .alias("__items"))
    return grouped.select(key, F.to_json(F.transform("__items", lambda x: x["__i"])).alias("procedures_json"))
