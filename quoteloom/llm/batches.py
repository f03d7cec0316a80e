"""Running Python over a DataFrame in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quoteloom.llm.corpus import unique_column_name, text_bytes

# Work arrays take some fifty times the text, which Spark's default of 64 MB a batch is too much for.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"
_OUTPUT_BATCH_ROWS = 8192


def annotate(
    docs: DataFrame, describe: Callable[[list[str]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Add the columns of ``schema``, for which ``describe`` gives one tuple per text of a batch."""
    fields = StructType.fromDDL(schema)
    arrow_type = pa.struct(to_arrow_schema(fields))

    def described(texts: pa.Array) -> pa.Array:
        return pa.array(list(describe(_decode_texts(texts))), arrow_type)

    result = unique_column_name(docs, "result")
    packed = _limit_arrow_batch_size(docs).withColumn(
        result, arrow_udf(described, fields)(text_bytes())
    )
    return packed.withColumns({name: col(result)[name] for name in fields.names}).drop(
        result
    )


def map_rows(
    rows: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``function``, as tuples in and out."""
    arrow_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = function(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    mapped.__name__ = function.__name__
    return _limit_arrow_batch_size(rows).mapInArrow(mapped, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[Iterator[list[tuple]]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Stream groups of a bounded size through ``function``, at far less cost per group than a grouped map."""
    key_of = itemgetter(*map(rows.columns.index, keys))

    def grouped(tuples: Iterator[tuple]) -> Iterator[tuple]:
        return function(list(group) for _, group in groupby(tuples, key_of))

    grouped.__name__ = function.__name__
    return map_rows(
        rows.repartition(*keys).sortWithinPartitions(*keys), grouped, schema
    )


def sum_vectors_by_group(
    docs: DataFrame, group: Column, count: Callable[[list[str]], np.ndarray]
) -> DataFrame:
    """Sum the fixed-size vectors that ``count`` gives for texts into rows of ``group``, ``slot``, ``total``.

    Each task adds up its own texts first, so a group that holds most of the corpus is no hot key.
    """

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            named = sorted(
                zip(batch[0].to_pylist(), _decode_texts(batch[1])), key=itemgetter(0)
            )
            for name, members in groupby(named, itemgetter(0)):
                sums[name] = sums.get(name, 0) + count([text for _, text in members])
        for name, totals in sums.items():
            slots = np.flatnonzero(totals)
            names = pa.repeat(name, len(slots))
            yield pa.record_batch(
                {"group": names, "slot": slots, "total": totals[slots]}
            )

    texts = _limit_arrow_batch_size(docs).select(
        group.alias("group"), text_bytes().alias("text")
    )
    partial = texts.mapInArrow(partial_sums, "group string, slot long, total long")
    return partial.groupBy("group", "slot").agg(F.sum("total").alias("total"))


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def _limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size, unless it has a value of its own."""
    settings = rows.sparkSession.conf
    settings.set(_BATCH_SETTING, settings.get(_BATCH_SETTING, _BATCH_BYTES))
    return rows
