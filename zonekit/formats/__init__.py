"""Small per-file decoders that run inside Spark tasks, for formats that Spark can't decode."""

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Pickle the decoders by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class UnreadableContentError(ValueError):
    """Raised when content can't be parsed in the expected format."""


def decoded(decoder: Callable, return_type: str, *cols: Column | str) -> Column:
    """Apply a decoder as an Arrow UDF. Unreadable content yields null instead of failing."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def try_decode(*values):
        try:
            return decoder(*values)
        except UnreadableContentError:
            return None

    def decode_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            map(try_decode, *(array.to_pylist() for array in arrays)), arrow_type
        )

    return F.arrow_udf(decode_batch, spark_type)(*cols)
