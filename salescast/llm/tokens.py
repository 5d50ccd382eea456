"""Tokenization with a given tokenizer, so that mixing and packing can count model tokens instead of words."""

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from salescast.llm.batches import map_texts
from salescast.sources.filesystem import SharedPath


def token_ids(
    spark: SparkSession, tokenizer_path: str, text: Column | str = "text"
) -> Column:
    """Encode the full text as token ids using a ``tokenizers`` JSON file. Null and empty texts yield no tokens.

    No special tokens are added, and any in the input are encoded as plain text. The tokenizer is serialized with tasks.
    """
    tokenizer = Tokenizer.from_str(SharedPath(spark, tokenizer_path).read_text())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.Array:
        # This setting is not preserved by pickling.
        tokenizer.encode_special_tokens = True
        # Encode texts individually, because batch encoding would start one thread per executor core.
        encodings = (
            tokenizer.encode(doc_text, add_special_tokens=False)
            for doc_text in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    return map_texts(text, encode, "array<int>")
