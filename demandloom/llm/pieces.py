"""SentencePiece encoding with subword sampling, and lossless decoding.

Training on multiple segmentations of the same text (subword regularization) makes a model more
robust. Each row's sample depends only on its text, its key and the seed, so results are
deterministic across reruns, task retries and repartitioning.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_valid_utf8, size, when, xxhash64

from demandloom.llm import batches
from demandloom.llm.piece_lattice import (
    PieceVocabulary,
    load_piece_vocabulary,
    sample_pieces,
    piece_ids_to_bytes,
)
from demandloom.llm.rows import (
    KeepColumns,
    column,
    pack_columns,
    text_of,
    unpack_columns,
)
from demandloom.llm.vocabularies import read_vocabulary_file

_SLICE_BYTES = 2 * batches.MEGABYTE


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    *,
    alpha: float = 0.5,
    seed: int = 42,
    key: str = "doc_id",
    text: str = "text",
    keep: KeepColumns = None,
) -> DataFrame:
    """Tokenize each text and add ``piece_ids``, ``n_pieces`` and ``lossless`` columns.

    ``lossless`` is true if the ids decode back to the original text. With ``alpha=0``,
    segmentations are sampled uniformly; a large ``alpha`` always selects the most likely one.

    Text is not normalized, and no BOS or EOS token is added. Null and empty texts produce no
    pieces. A null key is hashed like any other key, and duplicate rows get the same pieces.
    Change ``seed`` for each epoch to resample.
    """
    vocab_broadcast = _broadcast_vocabulary(docs, model_file)

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        vocab = PieceVocabulary(*vocab_broadcast.value)
        ids = sample_pieces(texts, seeds.to_numpy(), vocab, alpha)
        lossless = pc.equal(piece_ids_to_bytes(ids, vocab), texts.cast(pa.binary()))
        return batches.to_struct_array(piece_ids=ids, lossless=lossless)

    encode_udf = batches.sliced_udf(
        encode_batch, "piece_ids array<int>, lossless boolean", _SLICE_BYTES
    )
    encoded_col = encode_udf(text_of(text), xxhash64(lit(seed), column(key)))
    encoded_df = pack_columns(docs, keep, drawn=encoded_col).select("row", "drawn.*")
    encoded_df = encoded_df.withColumn("n_pieces", size("piece_ids").cast("long"))
    return unpack_columns(encoded_df, "piece_ids", "n_pieces", "lossless")


def decode_pieces(
    encoded_df: DataFrame,
    model_file: str,
    *,
    ids: str = "piece_ids",
    keep: KeepColumns = None,
) -> DataFrame:
    """Decode each array of piece ids into a ``decoded`` column. A null array decodes to null.

    Control pieces, null ids and out-of-range ids are skipped. Invalid UTF-8 bytes, such as those
    from a truncated sequence, are replaced with U+FFFD.
    """
    vocab_broadcast = _broadcast_vocabulary(encoded_df, model_file)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return piece_ids_to_bytes(id_lists, PieceVocabulary(*vocab_broadcast.value))

    max_id = len(PieceVocabulary(*vocab_broadcast.value).surfaces) - 1
    valid_ids = F.filter(column(ids), lambda piece_id: piece_id.between(0, max_id))
    decoded_bytes = batches.sliced_udf(decode_batch, "binary", _SLICE_BYTES)(valid_ids)
    decoded_col = when(
        column(ids).isNotNull(), make_valid_utf8(decoded_bytes.cast("string"))
    )
    return unpack_columns(
        pack_columns(encoded_df, keep, decoded=decoded_col), "decoded"
    )


def _broadcast_vocabulary(df: DataFrame, model_file: str) -> Broadcast:
    """Load and broadcast the vocabulary. Its size depends on the model file, not on the data."""
    vocab = load_piece_vocabulary(read_vocabulary_file(model_file))
    return df.sparkSession.sparkContext.broadcast(tuple(vocab))
