"""Infer nested JSON schemas without sampling. Only counts per path and type are shuffled and collected."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from modelyard.functions.binding import bind, select_non_null
from modelyard.functions.json_values import (
    elements,
    member_names,
    members,
    parse_document,
)
from modelyard.operators.bounded import collect_bounded

_INITIAL_DEPTH = 4
_SCALAR_TYPES = {
    "boolean": BooleanType(),
    "integer": LongType(),
    "double": DoubleType(),
}


@dataclass
class JsonField:
    """A node in an inferred JSON schema.

    ``kinds`` counts the values at this path by type. ``below`` holds the child nodes, keyed by field name,
    or by None for array elements.
    """

    kinds: Counter[str] = field(default_factory=Counter)
    below: dict[str | None, JsonField] = field(
        default_factory=lambda: defaultdict(JsonField)
    )

    @property
    def inferred_type(self) -> str:
        """The common type of all values, ignoring nulls and empty strings.

        Mixed numeric types widen to 'double'; otherwise the fallback is 'string'.
        """
        types = self.kinds.keys() - {"null", "empty"}
        return (
            types.pop()
            if len(types) == 1
            else "double" if types == {"integer", "double"} else "string"
        )

    def listed(self, path: str | None = None) -> Iterator[tuple[str, str, int]]:
        """Yield the path, type and non-null count of each descendant field."""
        for name, child in self._children().items():
            child_path = (
                f"{path}[]"
                if name is None
                else name if path is None else f"{path}.{name}"
            )
            yield child_path, child.inferred_type, child.kinds.total() - child.kinds[
                "null"
            ]
            yield from child.listed(child_path)

    def struct(self, text: DataType = StringType()) -> StructType:
        """Convert this object to a Spark schema, using the type ``text`` for fields inferred as 'string'."""
        return StructType(
            [
                StructField(name, child._data_type(text))
                for name, child in self._children().items()
            ]
        )

    def _data_type(self, text: DataType) -> DataType:
        if self.inferred_type == "list":
            return ArrayType(self.below.get(None, JsonField())._data_type(text))
        return (
            self.struct(text)
            if self._children()
            else _SCALAR_TYPES.get(self.inferred_type, text)
        )

    def _children(self) -> dict[str | None, JsonField]:
        keys_by_type = {
            "list": self.below.keys() & {None},
            "object": sorted(self.below.keys() - {None}),
        }
        return {
            name: self.below[name] for name in keys_by_type.get(self.inferred_type, ())
        }


def infer_fields(lines: DataFrame, text: Column) -> JsonField:
    """Infer the schema from lines that are a single JSON object. Unexpectedly deep nesting requires extra scans."""
    depth = _INITIAL_DEPTH
    while True:
        type_counts = collect_bounded(
            _flatten_json_paths(lines, text, depth).groupBy("path", "kind").count(),
            "JSON paths",
        )
        if not any(
            len(path) == depth and kind in ("object", "list")
            for path, kind, _ in type_counts
        ):
            break
        depth *= 2
    root = JsonField()
    for path, kind, count in type_counts:
        node = root
        for name in path:
            node = node.below[name]
        node.kinds[kind] = count
    return root


def _flatten_json_paths(lines: DataFrame, text: Column, depth: int) -> DataFrame:
    """Return the ``path`` and ``kind`` of every value down to ``depth``.

    Each iteration expands the values whose ``kind`` is still null.
    """
    path = F.col("path")
    kind = F.col("kind")
    value = F.col("value")

    def make_child(name: Column, child_value: Column) -> Column:
        return F.struct(
            F.array_append(path, name).alias("path"),
            F.lit(None).alias("kind"),
            child_value.alias("value"),
        )

    parent = F.struct(
        path,
        F.coalesce(kind, _infer_value_type(value)).alias("kind"),
        F.lit(None).cast("variant").alias("value"),
    )
    object_children = bind(
        members(value),
        lambda obj: F.transform(
            member_names(obj), lambda name: make_child(name, obj[name])
        ),
    )
    array_children = F.transform(
        elements(value), lambda item: make_child(F.lit(None).cast("string"), item)
    )
    expand_expr = F.inline(
        F.concat(
            F.array(parent), F.coalesce(object_children, array_children, F.array())
        )
    )

    objects = bind(
        parse_document(text),
        lambda document: F.when(members(document).isNotNull(), document),
    )
    nodes = lines.select(
        F.array().cast("array<string>").alias("path"),
        F.lit(None).alias("kind"),
        select_non_null(objects),
    )
    nodes = nodes.toDF("path", "kind", "value")
    for _ in range(depth):
        nodes = nodes.select(expand_expr)
    return nodes.select(path, F.coalesce(kind, _infer_value_type(value)).alias("kind"))


def _infer_value_type(value: Column) -> Column:
    def to_type_name(variant_schema: Column) -> Column:
        return (
            F.when(
                variant_schema == "STRING",
                F.when(value.try_cast("string") == "", "empty").otherwise("string"),
            )
            .when(variant_schema.startswith("OBJECT"), "object")
            .when(variant_schema.startswith("ARRAY"), "list")
            .when(variant_schema == "VOID", "null")
            .when(variant_schema == "BOOLEAN", "boolean")
            .when(variant_schema == "BIGINT", "integer")
            .otherwise("double")
        )

    return bind(F.schema_of_variant(value), to_type_name)
