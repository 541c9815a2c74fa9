"""Derive directories and bag paths from object names.

Three rules map an object name to a bag. They agree on typical names but differ on edge cases:

======================  ==============  ===============  ===============
name                    discovered_bag  strict_bag       innermost_bag
======================  ==============  ===============  ===============
``a/data/f``            ``a``           ``a``            ``a``
``a/data/b/data/f``     ``a``           ``a``            ``a/data/b``
``c/olddata/x/data/f``  ``c/olddata/``  ``c/olddata/x``  ``c/olddata/x``
``/data/f``             (empty)         null             (empty)
======================  ==============  ===============  ===============
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    call_function,
    concat,
    forall,
    left,
    length,
    lit,
    locate,
    octet_length,
    regexp_replace,
    replace,
    size,
    split,
    startswith,
    substring_index,
    transform,
    when,
)

from bagwarden.functions.columns import ColumnOrName, as_column

# Fixed directory and file names within a bag.
PAYLOAD_DIRECTORY = "data/"
PAYLOAD_MARKER = "/" + PAYLOAD_DIRECTORY
MANIFEST_NAME = "manifest-md5sum.txt"
STANDARD_MANIFEST_NAME = "manifest-md5.txt"

MAX_SEGMENT_BYTES = 255


def stop_prefix(name: ColumnOrName) -> Column:
    """Return the shortest prefix ending in ``data/``, where bag discovery stops, or null if there is none."""
    name = as_column(name)
    head = substring_index(name, PAYLOAD_DIRECTORY, 1)
    return when(name.contains(PAYLOAD_DIRECTORY), concat(head, lit(PAYLOAD_DIRECTORY)))


def is_pseudo_payload_prefix(prefix: ColumnOrName) -> Column:
    """Return whether a stop prefix is a false match for a payload directory, such as ``metadata/``."""
    return ~as_column(prefix).endswith(PAYLOAD_MARKER)


def bag_from_prefix(prefix: ColumnOrName) -> Column:
    """Return the bag discovered at a stop prefix: its parent, or the prefix itself for a pseudo-payload prefix."""
    return regexp_replace(prefix, PAYLOAD_MARKER + r"\z", "")


def discovered_bag(name: ColumnOrName) -> Column:
    """Return the bag that discovery finds when traversing the object's path."""
    return substring_index(stop_prefix(name), PAYLOAD_MARKER, 1)


def strict_bag(name: ColumnOrName) -> Column:
    """Return the shortest non-empty prefix of the name that is followed by ``/data/``."""
    marker_position = locate(PAYLOAD_MARKER, name, 2)
    return when(marker_position > 0, left(name, marker_position - 1))


def innermost_bag(name: ColumnOrName) -> Column:
    """Return the prefix before the last ``/data/``. Change events are attributed to this bag."""
    name = as_column(name)
    tail = substring_index(name, PAYLOAD_MARKER, -1)
    prefix_length = length(name) - length(tail) - len(PAYLOAD_MARKER)
    return when(name.contains(PAYLOAD_MARKER), left(name, prefix_length))


def is_payload_of(name: ColumnOrName, bag: ColumnOrName) -> Column:
    """Return whether the object is under the bag's payload directory, at any depth."""
    return startswith(name, concat(bag, lit(PAYLOAD_MARKER)))


def ancestors(name: ColumnOrName) -> Column:
    """Return the prefix before each slash, shortest first: ``a/b/f`` gives ``a`` and ``a/b``."""
    segments = split(name, "/")
    return transform(
        F.slice(segments, 1, size(segments) - 1),
        lambda _, index: call_function(
            "substring_index", as_column(name), lit("/"), index + 1
        ),
    )


def candidate_bags(name: ColumnOrName) -> Column:
    """Return all bags whose payload could contain the object. Explode to turn a prefix match into an equi-join."""
    name = as_column(name)
    # Fast path: nearly all names contain "data/" at most once and can skip the ancestor scan.
    is_nested = substring_index(name, PAYLOAD_DIRECTORY, 2) != name
    return (
        when(is_nested, F.filter(ancestors(name), lambda bag: is_payload_of(name, bag)))
        .when(
            name.contains(PAYLOAD_MARKER),
            array(substring_index(name, PAYLOAD_MARKER, 1)),
        )
        .otherwise(array())
    )


def last_segment(name: ColumnOrName) -> Column:
    """Return the path segment after the last slash, which is empty for a directory marker."""
    return substring_index(name, "/", -1)


def directory_of(name: ColumnOrName) -> Column:
    """Return the longest prefix ending in a slash, or an empty string at the bucket root."""
    return left(name, length(name) - length(last_segment(name)))


def parent_directory(prefix: ColumnOrName) -> Column:
    """Return the parent of the directory ``prefix``."""
    return directory_of(left(prefix, length(prefix) - 1))


def ancestor_directories(name: ColumnOrName) -> Column:
    """Return an array of the bucket root and every prefix ending in a slash, indexed by depth."""
    return array_prepend(
        transform(ancestors(name), lambda path: concat(path, lit("/"))), ""
    )


def path_depth(name: ColumnOrName) -> Column:
    """Count the slashes in the name."""
    return octet_length(name) - octet_length(replace(name, lit("/")))


def is_safe_relative_path(path: ColumnOrName) -> Column:
    """Return whether the relative path is valid on a filesystem as is and cannot escape its root directory."""
    path = as_column(path)
    return ~path.contains("\0") & forall(
        split(path, "/"),
        lambda segment: ~segment.isin("", ".", "..")
        & (octet_length(segment) <= MAX_SEGMENT_BYTES),
    )
