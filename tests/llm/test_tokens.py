import os
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salescast.llm.mixing import MixConfig, allocate
from salescast.llm.packing import assemble_sequences, pack_documents
from salescast.llm.tokens import token_ids
from salescast.runtime import create_literal_df
from tests.llm.corpus import documents, prose, with_clashing_columns
from tests.support import collect_sorted_rows

SPECIAL_TOKEN = "<|endoftext|>"
TEXTS = [
    None,
    "",
    "Grüße,\n\t世界 🍾",
    f"not the {SPECIAL_TOKEN} yet",
    "same",
    "same",
    prose(random.Random(0), 20_000),
]


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR must name the folder that holds byte_bpe_50k.json")
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


def test_packed_tokens_decode_to_original_texts(spark, tokenizer_path):
    docs = with_clashing_columns(documents(spark, TEXTS))
    token_ids_col = token_ids(spark, tokenizer_path)
    placements = pack_documents(docs, (64, 1024), size=F.size(token_ids_col))
    sequences = {
        row.sequence_id: row.tokens
        for row in assemble_sequences(docs, placements, token_ids_col).collect()
    }

    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for chunk in placements.filter("length > 0").orderBy("start").collect():
        tokens_by_doc[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
    assert [
        tokenizer.decode(tokens_by_doc[doc_id]) for doc_id in range(len(TEXTS))
    ] == [text or "" for text in TEXTS]
    assert tokenizer.token_to_id(SPECIAL_TOKEN) not in tokens_by_doc[3]


def test_mixing_counts_all_tokens_despite_tokenizer_truncation(
    spark, tokenizer_path, tmp_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    truncating_tokenizer_path = str(tmp_path / "truncating.json")
    token_count = len(tokenizer.encode(TEXTS[-1]))
    tokenizer.enable_truncation(8)
    tokenizer.save(truncating_tokenizer_path)

    docs = documents(spark, [None, TEXTS[-1]]).withColumn("source", F.lit("only"))
    weights = create_literal_df(spark, [("only", 1.0)], "source string, weight double")
    config = MixConfig(
        weights,
        budget_share=2.0,
        size=F.size(token_ids(spark, truncating_tokenizer_path)),
    )

    assert collect_sorted_rows(allocate(docs, config), "size", "taken") == [
        (0, 0),
        (token_count, 2 * token_count),
    ]
