"""Unicode normalisation, for which Spark has no built-in function."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from bagwarden.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def _compute_normal_forms(names: pa.Array) -> pa.Array:
    composed = [unicodedata.normalize("NFC", name) for name in names.to_pylist()]
    folded = [name.lower() for name in composed]
    return pa.StructArray.from_arrays(
        [pa.array(composed, pa.string()), pa.array(folded, pa.string())],
        ["composed", "folded"],
    )


def normal_forms(name: Column | str) -> Column:
    """Return a struct of the NFC form (``composed``) and its locale-independent lowercase form (``folded``)."""
    return arrow_udf(_compute_normal_forms, "composed string, folded string")(name)
