"""Helpers for running this package's Arrow code in Spark tasks on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.folders import Folder, get_shared_folder, make_unique_name
from tillroll.llm.arrays import chunk_by_weight, run_start_mask
from tillroll.llm.columns import with_struct_fields

Columns = dict[str, object]

# Bytes of text per batch. Intermediate arrays use roughly 20 times as much memory.
TEXT_BATCH_BYTES = 2 << 20

_contexts_with_package: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, whether or not it is installed there."""
    if spark.sparkContext in _contexts_with_package:
        return
    package = Path(__file__).resolve().parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, get_shared_folder(spark))
    name = f"{make_unique_name(package.name)}.zip"
    folder.create(name, archive.getvalue())
    spark.sparkContext.addPyFile(folder.url_of(name))
    _contexts_with_package.add(spark.sparkContext)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_text_batch_slices(
    texts: pa.Array, max_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, up to ``max_bytes`` each. A longer text gets its own slice."""
    return chunk_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def map_text_batches(
    df: DataFrame, text: Column, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that ``func`` returns for each text batch. Only texts are sent to Python."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    @arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_text_batch_slices(texts):
                yield pa.record_batch(
                    func(texts[batch_slice]), output_schema
                ).to_struct_array()

    return with_struct_fields(df, process_batches(text))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dicts of columns keyed by name."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(columns, output_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group is split across batches.

    With millions of small groups, this is far cheaper than one ``applyInArrow`` call per group.
    """
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(
            run_start_mask(combined[key].to_numpy(zero_copy_only=False))
        )[-1]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending
