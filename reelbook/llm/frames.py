"""Steps shared by the text operators: new columns from whole texts, and tables kept between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelbook.llm.words import SLICE_BYTES, free_memory, slices
from reelbook.session import work_path


#: Rows that Spark hands to Python at a time while a step is written; whole texts make wide rows.
BATCH_ROWS = 2000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor can reach, so a
    lost executor never costs more than the current step, and the size of
    the table is known when a join is planned.
    """
    path = work_path(df.sparkSession, name)
    settings = df.sparkSession.conf
    before = settings.get(_BATCH_SETTING)
    settings.set(_BATCH_SETTING, str(min(int(before), BATCH_ROWS) if int(before) > 0 else BATCH_ROWS))
    try:
        df.write.parquet(path)
    finally:
        settings.set(_BATCH_SETTING, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pack_row(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` as the ``used`` columns and one column ``_row`` with all others, so that no name can clash."""
    others = [c for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*others, F.lit(0).alias("_")).alias("_row"))


def unpack_row(packed: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return packed.select(*[F.col(c) if c in used else F.col("_row")[c].alias(c) for c in docs.columns])


def add_columns(df: DataFrame, new: str, compute: Callable[[pa.RecordBatch], dict],
                text: str = "text", drop: tuple[str, ...] = (), most: int = SLICE_BYTES) -> DataFrame:
    """``df`` with columns computed from runs of whole rows.

    ``new`` is the DDL of the new columns and ``compute`` gives their values
    for a batch with about ``most`` bytes of ``text``.  A new column replaces an input
    column of the same name; columns in ``drop`` are left out of the result.
    """
    added = StructType.fromDDL(new)
    names = {f.name.lower() for f in added}
    carried = [f for f in df.schema if f.name.lower() not in names and f.name not in drop]
    schema = StructType([*carried, *added])
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, most):
                values = compute(part)
                columns = [part[f.name] for f in carried] + [
                    pa.array(values[f.name], type=f.type) for f in arrow]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        free_memory()

    return df.mapInArrow(run, schema)
