"""Add columns computed in numpy from whole texts, a bounded slice at a time."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, _parse_datatype_string

from revista.llm.words import slices


def map_column(
    df: DataFrame,
    column: str,
    added: str,
    function: Callable[[pa.Array], dict],
    keep: list[str] | None = None,
) -> DataFrame:
    """``df`` with the ``added`` columns (a DDL schema) that ``function`` derives.

    ``function`` gets the values of the string or binary ``column``, nulls as
    empty values, and returns a list or array for each added column. ``keep``
    names the input columns to return (all by default); one that has the name
    of an added column is replaced by it.
    """
    new = _parse_datatype_string(added)
    taken = {field.name.lower() for field in new}
    kept = [f for f in df.schema if f.name.lower() not in taken and (keep is None or f.name in keep)]
    names, types = [f.name for f in kept], {f.name: pa_type(f.dataType) for f in new}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values in slices(batch.column(batch.schema.get_field_index(column))):
                made = function(values)
                arrays = [batch.column(batch.schema.get_field_index(n)).slice(first, len(values)) for n in names]
                arrays += [pa.array(made[name], type=kind) for name, kind in types.items()]
                yield pa.RecordBatch.from_arrays(arrays, names=[*names, *types])

    share_module_path(df.sparkSession)
    read = df.select(*dict.fromkeys(f"`{name}`" for name in [*names, column]))
    return read.mapInArrow(run, StructType([*kept, *new]))


def share_module_path(spark: SparkSession) -> None:
    """Let Python workers on this machine import the library from where the driver did.

    Elsewhere the library is installed or shipped with ``--py-files``, and the path is unused.
    """
    root, known = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment
    paths = known.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        known["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])


def pa_type(kind) -> pa.DataType:
    """The Arrow type of a Spark type."""
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
