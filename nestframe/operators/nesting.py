"""Nesting child rows into their parent as ordered arrays.

Children are grouped by parent key with ``collect_list`` over
``(order key, value)`` structs and sorted, so array order is the child's key
order whatever the shuffle order was, and null values are kept (a bare
``collect_list`` of a value drops nulls). Lists are built after one hash
shuffle on the parent key. A parent without children gets an empty array.

One element per child means a very popular parent makes one very large row;
``max_elements`` turns that into an explicit error instead of an oversized
task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestframe.functions.columns import empty_if_null, required

PIECE = 1_000_000


def collect_ordered(
    child: DataFrame, key: str, order_by: str, value: Column, name: str, widen: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """``(key, name)``: each key's values as an array ordered by ``order_by``.

    ``widen`` may add columns for ``value`` to the child rows.
    """
    # Collecting does not shrink rows, so map-side partial lists buy nothing:
    # hash-partition by the key (the one shuffle the grouping needs anyway)
    # and build every list after it, spread over all reduce tasks. Values are
    # computed there too, so that only what they are made from is moved.
    placed = child.repartition(key)
    placed = widen(placed) if widen else placed
    pairs = placed.select(F.col(key), F.struct(F.col(order_by).alias("o"), value.alias("v")).alias("__pair"))
    return pairs.groupBy(key).agg(
        F.sort_array(F.collect_list("__pair"))["v"].alias(name)
    )


def collect_in_pieces(child: DataFrame, key: str, order_by: str, value: Column, name: str, width: int = PIECE) -> DataFrame:
    """Like ``collect_ordered``, for keys that may hold a large share of all rows.

    The rows of a key are sorted in pieces of ``width`` values of the numeric
    ``order_by``, each in a task of its own; the last step only strings the
    finished pieces together, without their order keys.
    """
    piece = F.floor(F.col(order_by) / F.lit(width)).alias("__piece")
    pairs = child.select(F.col(key), piece, F.struct(F.col(order_by).alias("o"), value.alias("v")).alias("__pair"))
    part = F.sort_array(F.collect_list("__pair"))["v"].alias("__part")
    parts = pairs.repartition(key, "__piece").groupBy(key, "__piece").agg(part)
    ordered = F.sort_array(F.collect_list(F.struct("__piece", "__part")))
    return parts.repartition(key).groupBy(key).agg(F.flatten(ordered["__part"]).alias(name))


def _attach(
    parent: DataFrame,
    arrays: DataFrame,
    parent_key: str,
    child_key: str,
    name: str,
    null_safe: bool,
    strict: bool,
    max_elements: int | None,
) -> DataFrame:
    element_type = arrays.schema[name].dataType.elementType
    if null_safe:
        right = arrays.withColumnRenamed(child_key, "__k")
        joined = parent.join(right, parent[parent_key].eqNullSafe(right["__k"]), "left").drop("__k")
        arr = empty_if_null(F.col(name), element_type)
    elif strict:
        # A full outer join finds children whose parent is missing; they fail
        # the job inside the same pass instead of vanishing.
        marked = parent.withColumn("__parent", F.lit(True))
        right = arrays.withColumnRenamed(child_key, parent_key)
        joined = marked.join(right, on=parent_key, how="full_outer")
        arr = required(
            empty_if_null(F.col(name), element_type),
            F.col("__parent"),
            f"{name}: a child row references a missing {parent_key}",
        )
    else:
        right = arrays.withColumnRenamed(child_key, parent_key)
        joined = parent.join(right, on=parent_key, how="left")
        arr = empty_if_null(F.col(name), element_type)
    if max_elements is not None:
        arr = F.when(
            F.array_size(arr) > max_elements,
            F.raise_error(F.lit(f"{name}: more than {max_elements} elements in one document")),
        ).otherwise(arr)
    return joined.select(*[F.col(c) for c in parent.columns], arr.alias(name))


def embed_children(
    parent: DataFrame,
    child: DataFrame,
    parent_key: str,
    child_key: str,
    fields: dict[str, Column],
    order_by: str,
    name: str,
    *,
    null_safe: bool = False,
    strict: bool = False,
    max_elements: int | None = None,
    widen: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Nest each parent's children as an ordered array of structs.

    ``fields`` maps element field names to child expressions; ``widen`` adds
    columns for them to the children, once these are with their parent. With
    ``strict`` a child whose parent is missing fails the job; with
    ``null_safe`` a null key groups with a null parent key.
    """
    value = F.struct(*[expr.alias(n) for n, expr in fields.items()])
    arrays = collect_ordered(child, child_key, order_by, value, name, widen)
    return _attach(parent, arrays, parent_key, child_key, name, null_safe, strict, max_elements)


def embed_values(
    parent: DataFrame,
    child: DataFrame,
    parent_key: str,
    child_key: str,
    value: Column,
    order_by: str,
    name: str,
    *,
    null_safe: bool = False,
    strict: bool = False,
    max_elements: int | None = None,
) -> DataFrame:
    """Nest one value per child as an array ordered by the numeric ``order_by``; repeats and nulls kept."""
    arrays = collect_in_pieces(child, child_key, order_by, value, name)
    return _attach(parent, arrays, parent_key, child_key, name, null_safe, strict, max_elements)
