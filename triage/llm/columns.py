"""Column functions that run plain Python functions over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_ROWS = 256


def per_slice(make: Callable[[], Callable[[list], list]], returns: str, rows: int = SLICE_ROWS) -> Callable:
    """A column function that applies ``make()``'s function to lists of up to ``rows`` values.

    ``make`` runs once per task, so that it can load a vocabulary or a model.
    Nulls reach the function as None. Spark bounds a batch by rows and bytes, and
    only the Python objects of one slice of it exist at a time.
    """
    kind = to_arrow_type(DataType.fromDDL(returns))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = make()
        for values in batches:
            slices = [pa.array([], kind)]
            for at in range(0, len(values), rows):
                slices.append(pa.array(function(python_values(values.slice(at, rows))), kind))
            yield pa.concat_arrays(slices)

    return F.arrow_udf(run, returns)


def per_value(make: Callable[[], Callable], returns: str) -> Callable:
    """Like ``per_slice``, for a function of one value."""

    def over_list() -> Callable[[list], list]:
        one = make()
        return lambda values: [one(v) for v in values]

    return per_slice(over_list, returns)


def python_values(values: pa.Array) -> list:
    if pa.types.is_list(values.type) and pa.types.is_primitive(values.type.value_type):
        # Much faster than to_pylist, which makes an Arrow scalar of each number.
        return [v.values.to_numpy(zero_copy_only=False).tolist() if v.is_valid else None for v in values]
    return values.to_pylist()
