"""Token counts of texts, by merging byte pairs without producing ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invkit.llm.bpe import chunks, token_counter
from invkit.llm.shared import text_or_empty
from invkit.session import bound_batches


def count_tokens(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    ``definition`` is the JSON text of a BPE tokenizer whose tokens never span
    white space. NULL and empty texts have no tokens. Repeated rows are counted
    each.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(shared.value)
        for batch in batches:
            tokens = [sum(map(count, chunks(t.as_py()))) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    body = text_or_empty(text)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.octet_length(body).cast("long").alias("n_bytes"), body.alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
