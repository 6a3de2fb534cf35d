"""Look up record values by field name, and build keys for comparing and deduplicating records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOG2_BLOCK_IDS = 8


def position(names: Column, name: Column) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in ``names``, or -1 if not found."""
    return (F.array_position(names, name) - 1).cast("int")


def field_positions(names: Column, target_names: Column) -> Column:
    """Return the :func:`position` of each target name in ``names``."""
    return F.transform(target_names, lambda name: position(names, name))


def values_at_positions(values: Column, positions: Column) -> Column:
    """Return the values at ``positions``, with null for out-of-range positions."""
    return F.transform(positions, lambda index: F.get(values, index))


def values_by_name(value_map: Column, target_names: Column) -> Column:
    """Look up each target name in ``value_map``, returning null for missing keys."""
    return F.transform(target_names, lambda name: value_map[name])


def digest(content: Column) -> Column:
    """Hash an array or struct with SHA-256 so that rows can be compared without shuffling their text."""
    return F.unhex(F.sha2(F.to_json(content), 256))


def id_block(id_column: str) -> Column:
    """Bucket each row into a ``block`` of 256 consecutive ids.

    Grouping by block bounds the size of a set of distinct rows, regardless of skew in the other keys or the
    number of duplicates. Collecting into such a set deduplicates rows before the shuffle.
    """
    return F.shiftright(id_column, _LOG2_BLOCK_IDS).alias("block")
