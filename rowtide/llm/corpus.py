"""Shared Spark helpers for reading documents, mapping over their texts and materializing intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.llm.arrays import split_by_weight
from rowtide.llm.texts import TextBatch
from rowtide.operators.lookups import Lookup
from rowtide.sources.tables import read_table
from rowtide.workspace import resolve_hadoop_path, limit_arrow_batches, materialize

SLICE_BYTES = 2**18
_BROADCAST_BYTES_PER_ID = 16
_MIN_TASK_BYTES, _ROW_GROUP_BYTES = 2**20, 2**27

Columns = Mapping[str, object]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is one small file that Spark would read in one task."""
    documents = read_table(spark, data_dir, "documents")
    file_system, path = resolve_hadoop_path(spark, f"{data_dir}/documents.parquet")
    status = file_system.getFileStatus(path)
    if status.isFile() and 2 * _MIN_TASK_BYTES <= status.getLen() <= _ROW_GROUP_BYTES:
        num_partitions = min(
            status.getLen() // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
        )
        return documents.repartition(num_partitions, "doc_id")
    return documents


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each non-null ``key``.

    If there are no duplicates, only the keys are shuffled.
    """
    df = df.where(col(key).isNotNull())
    if df.groupBy(key).count().where("count > 1").count() == 0:
        return df
    window = Window.partitionBy(f"row.{key}").orderBy(
        desc(f"row.{order_col}"), to_json("row").desc()
    )
    ranked_df = df.select(struct("*").alias("row")).withColumn(
        "place", row_number().over(window)
    )
    return ranked_df.where("place = 1").select("row.*")


def select_texts(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Deduplicate documents and select ``doc_id``, ``text`` as non-null binary, and any extra SQL expressions."""
    return deduplicate_by_key(documents).selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(binary(string(text)), X'') AS text",
        *extra_exprs,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches.

    ``func`` must yield mappings from the column names in ``schema`` to arrays or lists.
    """
    limit_arrow_batches(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[TextBatch]:
    """Yield slices of roughly ``slice_bytes`` from each batch, without splitting individual texts."""
    for batch in filter(len, batches):
        for start, end in split_by_weight(TextBatch(batch).lengths + 256, slice_bytes):
            yield TextBatch(batch[start:end])


def map_texts(
    texts: DataFrame, func: Callable[[TextBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to slices of ``texts``. Columns of ``schema`` that it does not return are passed through."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for text_slice in iter_text_slices(batches):
            yield {
                **dict(zip(text_slice.rows.column_names, text_slice.rows.columns)),
                **func(text_slice),
            }

    return map_batches(texts, process_slices, schema)


def exclude_documents(documents: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose ``doc_id`` is not in ``rejected_df``, preserving all columns.

    The rejected ids are broadcast when small enough, to avoid shuffling the texts.
    """
    ids_df = materialize(rejected_df.select("doc_id"))
    keyed_df = deduplicate_by_key(documents).select("doc_id", struct("*").alias("row"))
    return (
        Lookup(ids_df, ["doc_id"], _BROADCAST_BYTES_PER_ID * ids_df.count())
        .join(keyed_df, "left_anti")
        .select("row.*")
    )
