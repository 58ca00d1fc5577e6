"""JSON documents to flat rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

from hearth.functions.arrays import json_whole


#: A string value that starts like an object.
QUOTED_OBJECT = r'"\s*\{'


def _objects(text: Column, field: str, elements: Column, kind: DataType) -> Column:
    """List elements, given as text, parsed as objects.

    A string that holds an object's text looks like that object here, so the elements' JSON types are read
    too where the whole text has such a string.
    """
    typed = json_whole(F.when(text.rlike(QUOTED_OBJECT), text), StructType([StructField(field, ArrayType(VariantType()))]))[field]
    is_object = lambda value: value.isNull() | F.startswith(F.schema_of_variant(value), F.lit("OBJECT"))
    parsed = lambda element, value: F.from_json(F.when(element.isNull() | is_object(value), element).otherwise("{}"), kind)
    return F.zip_with(elements, F.ifnull(typed, F.array().cast(ArrayType(VariantType()))), parsed)


def parse_envelope(df: DataFrame, col: str, schema: StructType, into: str = "doc",
                   malformed_col: str | None = None) -> DataFrame:
    """Parse JSON text in ``col`` against a fixed schema into struct column ``into``.

    Text that is not one JSON object, or has anything after it, gives NULL. A value of the wrong JSON
    type nulls only that field, and unknown keys are ignored. Lists of objects are parsed element by
    element: one that is no object becomes an object without values, and its neighbours stay.
    ``malformed_col`` adds a boolean column that marks text without a valid object.
    """
    by_element = [isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType) for f in schema]
    outer = StructType([StructField(f.name, ArrayType(StringType())) if each else f for f, each in zip(schema, by_element)])
    out = df.withColumn(into, json_whole(col, outer))
    if malformed_col:
        out = out.withColumn(malformed_col, F.col(col).isNotNull() & F.col(into).isNull())

    def field(f: StructField, each: bool) -> Column:
        value = F.col(into)[f.name]
        return (_objects(F.col(col), f.name, value, f.dataType.elementType) if each else value).alias(f.name)

    return out.withColumn(into, F.struct(*[field(f, each) for f, each in zip(schema, by_element)]))


def explode_records(df: DataFrame, array_col: Column | str, into: str = "record",
                    position: str | None = None) -> DataFrame:
    """One row per array element; a NULL or empty array yields one row with a NULL element.

    Only the outer array is exploded, so inner arrays stay arrays (no cross product).
    """
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    if position is None:
        return df.withColumn(into, F.explode_outer(arr))
    return df.select("*", F.posexplode_outer(arr).alias(position, into))


def project_fields(df: DataFrame, struct_col: str, mapping: Mapping[str, str],
                   carry: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Select ``carry`` columns (renamed old -> new), then lift each struct field to a column.

    ``mapping`` is field name -> output column name, in output order. Built as one ``select``,
    so the whole projection is a single plan node.
    """
    cols = [F.col(old).alias(new) for old, new in carry]
    cols += [F.col(f"{struct_col}.{key}").alias(name) for key, name in mapping.items()]
    return df.select(*cols)
