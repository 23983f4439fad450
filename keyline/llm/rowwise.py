"""Arrow-batched column functions, for whole batches or one row at a time."""

from __future__ import annotations

import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

SLICE_ROWS = 500


def show_package_to_tasks() -> None:
    """Let tasks on this machine import the package from where it was imported
    here. On a cluster it comes with the job, as with ``--py-files``."""
    environment = SparkSession.active().sparkContext.environment
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    known = environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, root]))


def batch_function(fn: Callable, returns: str) -> Callable:
    """A column function that applies ``fn`` to whole Arrow arrays."""
    show_package_to_tasks()
    return F.arrow_udf(fn, DataType.fromDDL(returns))


def row_function(fn: Callable, returns: str) -> Callable:
    """A column function that applies ``fn`` to each row's values.

    Batches cross to Python as Arrow arrays. ``returns`` is the result type as
    DDL; a struct result is a tuple in field order, an array result a list.
    """
    show_package_to_tasks()
    result = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result)
    names = result.fieldNames() if isinstance(result, StructType) else None

    def convert(rows: list) -> pa.Array:
        if names is None:
            return pa.array(rows, arrow_type)
        fields = list(zip(*rows)) or [()] * len(names)
        return pa.StructArray.from_arrays(
            [pa.array(v, arrow_type.field(i).type) for i, v in enumerate(fields)],
            fields=[arrow_type.field(i) for i in range(len(names))])

    def run(*columns: pa.Array) -> pa.Array:
        # Workers live on through many batches and stages; what Arrow freed goes back.
        pa.default_memory_pool().release_unused()
        # Python objects of long texts take much memory, so few rows are held as such.
        slices = ([c.slice(k, SLICE_ROWS).to_pylist() for c in columns] for k in range(0, max(1, len(columns[0])), SLICE_ROWS))
        return pa.concat_arrays([convert([fn(*row) for row in zip(*values)]) for values in slices])

    return F.arrow_udf(run, result)
