"""Node ids: paths such as ``Total/12/5210`` that identify a series within the hierarchy."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiercast.functions.columns import ColumnOrName, as_column

SEPARATOR = "/"
ROOT_LABEL = "Total"
UNKNOWN_LABEL = "unknown"

# An integer with no leading zeros that fits a BIGINT, so ids round-trip through split and join.
_PLAIN_NUMBER = "(?:0|[1-9][0-9]{0,17})"


def node_id(*keys: ColumnOrName) -> Column:
    """Build a node id from hierarchy keys, root first; null if any key is null."""
    parts = [as_column(keys[0]).cast("string")]
    for key in keys[1:]:
        parts += [F.lit(SEPARATOR), as_column(key).cast("string")]
    return F.concat(*parts)


def path_ids(*keys: ColumnOrName) -> Column:
    """Return the array of ids from the root down to the node identified by ``keys``."""
    return F.array(*[node_id(*keys[:depth]) for depth in range(1, len(keys) + 1)])


def depth_of(node: ColumnOrName) -> Column:
    """Count the segments in a node id; a root has depth 1."""
    return F.octet_length(node) - F.octet_length(F.replace(node, F.lit(SEPARATOR))) + 1


def ancestor_at(node: ColumnOrName, depth: Column | int) -> Column:
    """Return the ancestor id formed by the first ``depth`` segments."""
    return F.call_function(
        "substring_index", as_column(node), F.lit(SEPARATOR), F.lit(depth)
    )


def parent_of(node: ColumnOrName) -> Column:
    """Return the parent id, or null for a root."""
    depth = depth_of(node)
    return F.when(depth > 1, ancestor_at(node, depth - 1))


def last_segment(node: ColumnOrName) -> Column:
    """Return the segment after the last separator."""
    return F.substring_index(node, SEPARATOR, -1)


def split_node_id(node: ColumnOrName, level_schema: StructType) -> list[Column]:
    """Split an id into columns matching ``level_schema``; levels below the node are null."""
    segments = F.split(node, SEPARATOR)
    return [
        F.get(segments, index).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(level_schema)
    ]


def is_numbered_path(
    node: ColumnOrName, min_depth: int = 3, max_depth: int = 3
) -> Column:
    """Check whether an id is the root label followed by integer keys (shop and item by default)."""
    keys_pattern = f"(?:{SEPARATOR}{_PLAIN_NUMBER}){{{min_depth - 1},{max_depth - 1}}}"
    return as_column(node).rlike(rf"\A{re.escape(ROOT_LABEL)}{keys_pattern}\z")


def as_segment(label: ColumnOrName) -> Column:
    """Sanitise a label as a path segment: replace separators with dashes and null with 'unknown'."""
    return F.coalesce(
        F.replace(label, F.lit(SEPARATOR), F.lit("-")), F.lit(UNKNOWN_LABEL)
    )


def as_trimmed_segment(label: ColumnOrName) -> Column:
    """Trim a label and apply :func:`as_segment`; blank labels also become 'unknown'."""
    return as_segment(F.nullif(F.trim(label), F.lit("")))
