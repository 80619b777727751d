"""SentencePiece encoding with seeded BPE-dropout, and the matching decoder. Neither requires a shuffle."""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, make_valid_utf8, xxhash64

from hearthlake.llm.columns import named, sanitize_text, with_struct_fields
from hearthlake.llm.merge_dropout import PieceModel
from hearthlake.llm.tasks import apply_arrow_udf, make_struct_array


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    dropout: float = 0.1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, adding `token_ids`, `n_tokens` and `lossless` (whether the ids decode back to the text).

    Each candidate merge is skipped with probability `dropout`, based on a hash of the seed, row id, position
    and piece. Output is therefore deterministic for a given seed, another seed gives another segmentation, and
    dropout 0 matches the SentencePiece library. The one exception is U+2581 in the input: the library treats
    it as a space, while this encoder preserves it through byte fallback.

    Null and empty texts produce no tokens. A null row id is a valid key, and duplicate rows get the same tokens.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")
    model_broadcast = _broadcast_model(docs, model_path)

    def encode_batch(texts: pa.Array, row_seeds: pa.Array) -> pa.StructArray:
        model = _load_model(model_broadcast.value)
        ids = model.encode(texts, row_seeds.to_numpy().view(np.uint64), dropout)
        lossless = pc.equal(model.decode(ids), texts.cast(pa.binary()))
        return make_struct_array(
            token_ids=ids,
            n_tokens=ids.value_lengths().cast(pa.int64()),
            lossless=lossless,
        )

    row_seed = xxhash64(lit(seed).cast("long"), named(id_col).cast("string"))
    schema = "token_ids array<int>, n_tokens long, lossless boolean"
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            docs.sparkSession, encode_batch, schema, sanitize_text(text_col), row_seed
        ),
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "token_ids", text_col: str = "text"
) -> DataFrame:
    """Decode each list of token ids into `text_col`. Works for any segmentation.

    Null and empty lists decode to an empty string, and control ids and null ids are skipped. Byte ids that
    form invalid UTF-8 become U+FFFD. An out-of-vocabulary id fails the job.
    """
    model_broadcast = _broadcast_model(df, model_path)
    decoded = apply_arrow_udf(
        df.sparkSession,
        lambda ids: _load_model(model_broadcast.value).decode(ids),
        "binary",
        named(ids_col),
    )
    return df.withColumn(text_col, make_valid_utf8(decoded.cast("string")))


@lru_cache(maxsize=2)
def _load_model(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    """Validate the model file on the driver, then broadcast its bytes."""
    serialized = Path(model_path).read_bytes()
    _load_model(serialized)
    return df.sparkSession.sparkContext.broadcast(serialized)
