"""Encode and decode text with a SentencePiece byte-pair encoding (BPE) model.

Token ids match those of the ``sentencepiece`` library, which is used only to read the model file.
The vocabulary has a fixed size for a given model and is broadcast, so no shuffle is needed.
"""

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.arrays import split_batches, iter_text_slices
from lendlake.llm.corpus import to_valid_text
from lendlake.llm.pieces import Codec, read_vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"


def tokenize(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, the full text's token ``ids`` and the ``decoded`` text for each row.

    No BOS or EOS tokens are added. The model defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR``
    directory. Null or empty text yields no tokens. Rows are processed independently, so duplicates
    and null document ids are preserved. Other columns are ignored; empty input returns no rows.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    tokenizer = Tokenizer(docs.sparkSession, path)

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids = tokenizer.codec().encode(batch["text"])
            decoded = tokenizer.codec().decode(ids)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "decoded": decoded}
            )

    texts = docs.select("doc_id", to_valid_text())
    schema = f"doc_id {texts.dtypes[0][1]}, ids array<int>, decoded string"
    return texts.mapInArrow(round_trip, schema)


class Tokenizer:
    """Column functions for a BPE model with byte fallback and no text normalisation."""

    def __init__(self, spark: SparkSession, model_path: str):
        self._shared = spark.sparkContext.broadcast(
            {"vocabulary": read_vocabulary(model_path)}
        )

    def encode(self, text: Column) -> Column:
        """Encode non-null text as token ids."""

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self.codec().encode(texts[chunk]) for chunk in iter_text_slices(texts)]
            )

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """Decode token ids, including sequences the encoder never produces. Nulls stay null."""

        @F.arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            return self.codec().decode(id_lists)

        return decode(ids)

    def codec(self) -> Codec:
        """Return the per-process codec, kept on the broadcast to reuse its caches across tasks."""
        cache = self._shared.value
        if "codec" not in cache:
            cache["codec"] = Codec(**cache["vocabulary"])
        return cache["codec"]
