"""Count tokens as the symbols remaining after rank-synchronous BPE merging (see ``bpe``)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.tokenizing import BatchEncoder

_BATCH_BYTES = 2**24


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, without a shuffle.

    No special tokens are added, and texts are never padded or truncated. A special token within a
    text counts as one token, matching the ``tokenizers`` default. Null and empty texts have zero
    bytes and tokens. Pairs of equal rank merge left to right, and duplicate rows are counted
    separately. Null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    encoder = BatchEncoder(tokenizer_json)

    @arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        batches = Ragged.of_texts(texts).slices(_BATCH_BYTES)
        return pa.array(np.concatenate([encoder.count(batch) for batch in batches]))

    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        count_tokens_udf(text_or_empty()).alias("n_tokens"),
    )
