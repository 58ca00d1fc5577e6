"""Array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from hearth.functions.text import clean_text


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_whole(col: Column | str, kind: DataType) -> Column:
    """JSON text as a value of ``kind``; NULL if anything but that one value is in the text.

    Spark's JSON functions ignore what follows the first value. So the text is read as one field of an
    object that goes on after it: if the next field is found, nothing came between.
    """
    framed = F.concat(F.lit('{"value":'), _c(col), F.lit(',"end":1}'))
    read = F.from_json(framed, StructType([StructField("value", kind), StructField("end", IntegerType())]))
    return F.when(read["end"] == 1, read["value"])


def decode_string_array(col: Column | str) -> Column:
    """Amenity text as a list of clean names, each once, in order of first mention.

    The text is either a JSON array or, whatever else it says, a single name. NULL has no list.
    """
    c = _c(col)
    names = F.ifnull(json_whole(c, ArrayType(StringType())), F.array(c))
    return F.when(c.isNotNull(), F.array_distinct(F.array_compact(F.transform(names, clean_text))))


def distinct_elements(col: Column | str) -> Column:
    """Drop later repeats of an element, keeping first-seen order; NULL stays NULL."""
    return F.array_distinct(_c(col))


def element_count(col: Column | str) -> Column:
    """Array length, 0 for a NULL array."""
    return F.coalesce(F.array_size(_c(col)), F.lit(0)).cast("int")
