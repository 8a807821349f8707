"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from funnelwright.llm.tokens import ID_TYPE, tokenizer_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "The same text, twice.",
    "The same text, twice.",
    "don't  DON'T \n\n it's 1,234.50 $ -- (ok)?!",
    "ΣΊΣΥΦΟΣ İstanbul cafe\u0301 ǅ ß\xa0 wide\u3000 gap\u2003\nend\x85 ",
    "中文没有空格。日本語も。 😀👍🏽",
    "x<|endoftext|>y  <|endoftext|> <|startoftext|></w> <|ENDOFTEXT|>",
    "\x00\x01\x1c nul \x7f \ufffd",
    "a" * 3001 + " " + "!" * 777,
]


def documents(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None
) -> DataFrame:
    """Create a three-partition DataFrame of documents, numbered from 0 unless `ids` are given."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose values are their own names, including a dotted and a duplicate name."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*names, "a.b", "_0", "_0"))
    )


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words, varied enough that n-grams do not repeat by chance."""
    return [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 7)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, num_sentences: int) -> str:
    """Generate sentences of eight random words each."""
    return " ".join(
        " ".join(words(rng, 8)).capitalize() + "." for _ in range(num_sentences)
    )


def reference_token_ids(vocabulary: str, texts: Sequence) -> list[list[int]]:
    """Return the expected token ids by encoding each full text with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpacked(ids: bytes) -> list[int]:
    """Unpack binary token ids into a list."""
    return np.frombuffer(ids, ID_TYPE).tolist()
