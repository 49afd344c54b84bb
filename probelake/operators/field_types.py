"""Schema inference: discover the fields in JSON records and the value types of each.

Spark's built-in inference merges whole schemas in one process, only reads files, and is lossy:
it treats empty strings as null and drops empty objects. Here the JVM deduplicates records by
shape, one example of each shape is traversed, and the result is a table with one row per field.
"""

import json
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from probelake.schemas import nullable_struct

# Bit flags for JSON value types. HUGE marks integers that overflow a bigint.
OBJECT, ARRAY, BOOLEAN, TEXT, FRACTION, INTEGER, HUGE = (1 << bit for bit in range(7))

# Maps bitmasks to Spark types. The first mask that covers all observed types is used.
_SCALAR_TYPES = {
    BOOLEAN: BooleanType(),
    INTEGER: LongType(),
    INTEGER | HUGE: DecimalType(38),
    INTEGER | HUGE | FRACTION: DoubleType(),
}

# A VARIANT's schema does not distinguish integers this large from fractional numbers.
_HUGE_INTEGER = r"[:,\[]\s*+-?\d{19}"


def record_shapes(records: DataFrame, group_col: str) -> DataFrame:
    """Return `row_count`, `example` and `other_example` per `group_col` and `record_text` shape.

    Records share a shape if they have the same value types at the same paths, in any order.
    """
    text = F.col("record_text")
    variant_schema = F.schema_of_variant(F.try_parse_json(text))
    shape = F.regexp_replace(variant_schema, r"(?<=: |<)DECIMAL\(\d+,\d+\)", "DOUBLE")
    shape = F.coalesce(F.when(~text.rlike(_HUGE_INTEGER), shape), text)
    return records.groupBy(group_col, F.md5(shape).alias("shape")).agg(
        F.count("*").alias("row_count"),
        F.min(text).alias("example"),
        F.max(text).alias("other_example"),
    )


def field_kinds(shapes: DataFrame, group_col: str) -> DataFrame:
    """Return the `path` and type bitmask (`kinds`) of every field at any depth, per `group_col`.

    A path is the list of keys leading to the field; a null entry represents an array's elements.
    """

    def infer_field_types(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scalar_flags = {type(None): 0, bool: BOOLEAN, str: TEXT, float: FRACTION}

        def visit(fields: dict, members) -> None:
            """Merge `members` into a tree that maps each name to `[kinds, children]`."""
            for name, value in members:
                node = fields.get(name) or fields.setdefault(name, [0, {}])
                value_type = type(value)
                if value_type in scalar_flags:
                    node[0] |= scalar_flags[value_type]
                elif value_type is int:
                    node[0] |= INTEGER if -(2**63) <= value < 2**63 else HUGE
                elif value_type is dict:
                    node[0] |= OBJECT
                    visit(node[1], value.items())
                else:
                    node[0] |= ARRAY
                    visit(node[1], [(None, element) for element in value or [None]])

        def flatten_tree(fields: dict, parent_path: list):
            for name, (kinds, children) in fields.items():
                yield {"path": [*parent_path, name], "kinds": kinds}
                yield from flatten_tree(children, [*parent_path, name])

        arrow_schema = pa.schema(
            {group_col: pa.string(), "path": pa.list_(pa.string()), "kinds": pa.int32()}
        )
        for batch in batches:
            trees = defaultdict(dict)
            for key, text in zip(
                batch[group_col].to_pylist(), batch["example"].to_pylist()
            ):
                visit(trees[key], json.loads(text).items())
            rows = [
                {group_col: key, **row}
                for key in trees
                for row in flatten_tree(trees[key], [])
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    output_schema = f"{group_col} string, path array<string>, kinds int"
    batch_kinds = shapes.select(group_col, "example").mapInArrow(
        infer_field_types, output_schema
    )
    return batch_kinds.groupBy(group_col, "path").agg(F.bit_or("kinds").alias("kinds"))


def describe_fields(kinds: DataFrame, group_col: str) -> DataFrame:
    """List each `field_path`, such as `a.b[].c`, and its `data_type`, per `group_col`.

    Fields with mixed types or no values are reported as `string`. Their descendants are omitted,
    as are empty structs and arrays of empty structs.
    """
    # Structs and arrays are listed only through their leaf fields: each leaf is exploded into
    # its ancestors, whose types are inferred from the next segment of its path.
    pruned = _without_descendants(kinds, _mixed_type_fields(kinds), group_col)
    leaf_fields = pruned.filter(~F.col("kinds").isin(OBJECT, ARRAY))
    depth = F.col("depth")
    path_length = F.size("path")
    kinds_at_depth = (
        F.when(depth == path_length, F.col("kinds"))
        .when(F.get("path", depth).isNull(), ARRAY)
        .otherwise(OBJECT)
    )
    all_fields = leaf_fields.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), path_length))
    ).select(
        group_col,
        F.slice("path", 1, depth).alias("path"),
        kinds_at_depth.alias("kinds"),
    )

    segments = F.transform(
        "path", lambda name: F.coalesce(F.concat(F.lit("."), name), F.lit("[]"))
    )
    integer_mask = INTEGER | HUGE
    data_type = (
        F.when(_has_only_kinds(OBJECT), "struct")
        .when(_has_only_kinds(ARRAY), "array")
        .when(_has_only_kinds(BOOLEAN), "boolean")
        .when(_has_only_kinds(integer_mask), "bigint")
        .when(_has_only_kinds(integer_mask | FRACTION), "double")
        .otherwise("string")
    )
    return (
        all_fields.groupBy(
            group_col,
            F.substr(F.array_join(segments, ""), F.lit(2)).alias("field_path"),
        )
        .agg(F.bit_or("kinds").alias("kinds"))
        .select(group_col, "field_path", data_type.alias("data_type"))
    )


def record_schema(kinds: DataFrame) -> StructType:
    """Build the schema that `describe_fields` reports from a single group's `field_kinds`."""
    children_by_path = defaultdict(dict)
    for (*parent_path, name), type_mask in kinds.select("path", "kinds").collect():
        children_by_path[tuple(parent_path)][name] = type_mask

    def resolve_type(path: tuple, type_mask: int) -> DataType | None:
        if type_mask not in (OBJECT, ARRAY):
            compatible_types = (
                dtype
                for mask, dtype in _SCALAR_TYPES.items()
                if type_mask and not type_mask & ~mask
            )
            return next(compatible_types, StringType())
        child_types = {
            name: resolve_type((*path, name), child_mask)
            for name, child_mask in sorted(children_by_path[path].items())
        }
        child_types = {
            name: dtype for name, dtype in child_types.items() if dtype is not None
        }
        if not child_types:
            return None
        return (
            ArrayType(child_types[None])
            if type_mask == ARRAY
            else nullable_struct(**child_types)
        )

    return resolve_type((), OBJECT) or StructType()


def _has_only_kinds(mask: int) -> Column:
    return (F.col("kinds") != 0) & (F.col("kinds").bitwiseAND(~mask) == 0)


def _mixed_type_fields(kinds: DataFrame) -> DataFrame:
    has_nested_type = F.col("kinds").bitwiseAND(OBJECT | ARRAY) != 0
    return kinds.filter(has_nested_type & ~F.col("kinds").isin(OBJECT, ARRAY)).drop(
        "kinds"
    )


def _ancestors() -> Column:
    path_tail = F.slice("path", 2, F.size("path"))
    return F.transform(path_tail, lambda _, position: F.slice("path", 1, position + 1))


def _without_descendants(
    kinds: DataFrame, ancestors: DataFrame, group_col: str
) -> DataFrame:
    descendants = kinds.withColumn("ancestor", F.explode(_ancestors())).join(
        ancestors.withColumnRenamed("path", "ancestor"),
        [group_col, "ancestor"],
        "left_semi",
    )
    return kinds.join(descendants, [group_col, "path"], "left_anti")
