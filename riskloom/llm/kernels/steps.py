"""Adapters between Spark's Arrow batches and steps that return plain columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast

from riskloom.llm.kernels.arrays import find_component_roots
from riskloom.llm.kernels.text import rebatch_by_text_size

Batches = Iterable[pa.RecordBatch]
Columns = Iterator[Sequence]


def to_arrow_udf(step: Callable, schema: pa.Schema, arguments: Sequence) -> Callable:
    """Make a step that yields lists or arrays yield Arrow batches of ``schema``."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        values = [
            value.value if isinstance(value, Broadcast) else value
            for value in arguments
        ]
        for columns in step(batches, *values):
            arrays = [
                (
                    column.cast(kind)
                    if isinstance(column, pa.Array)
                    else pa.array(column, kind)
                )
                for column, kind in zip(columns, schema.types, strict=True)
            ]
            if len(arrays[0]):
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    run.__name__ = step.__name__
    return run


def per_text(batches: Batches, step: Callable, *arguments) -> Columns:
    """Replace the last column, ``text``, by the columns that ``step`` makes of it."""
    for chunk in rebatch_by_text_size(batches):
        yield [*chunk.columns[:-1], *step(chunk["text"], *arguments)]


def label_components(batches: Batches) -> Columns:
    """From all of a partition's edges, every node that is connected to a smaller one, and that."""
    if edges := list(batches):
        joined = pa.concat_batches(edges)
        nodes, roots = find_component_roots(joined[0].to_numpy(), joined[1].to_numpy())
        yield nodes[nodes != roots], roots[nodes != roots]
