"""Sampled SentencePiece encoding, for subword regularization, and lossless decoding.

Both run in a single pass with no shuffle. Each task receives a copy of the vocabulary, whose size
is fixed by the model file.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from coverbook.llm.arrays import RaggedArray
from coverbook.llm.frames import annotate, utf8
from coverbook.llm.lattice import PieceVocabulary, sample_segmentations

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def load_vocabulary(model_path: str | Path) -> PieceVocabulary:
    """Load a SentencePiece model; raise ValueError if it lacks the byte fallback to be lossless.

    A unigram model's scores are log probabilities. A BPE model's scores are integers that only rank
    its merges, so its pieces are assigned Zipf-distributed probabilities in id order.
    """
    model = SentencePieceProcessor(model_file=str(model_path))
    piece_bytes, byte_ids = [], {}
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            byte_ids[int(piece[1:-1], 16)] = piece_id
            piece_bytes.append(bytes([int(piece[1:-1], 16)]))
        elif (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            piece_bytes.append(b"")
        else:
            piece_bytes.append(piece.replace(_SPACE_MARK, " ").encode())
    if len(byte_ids) < 256:
        raise ValueError(
            f"{model_path} has no byte fallback, so it cannot spell every text"
        )

    scores = np.array(model.get_score(list(range(len(model)))))
    if np.array_equal(scores, scores.round()):
        frequencies = 1 / np.arange(1, len(model) + 1)
        scores = np.log(frequencies / frequencies.sum())
    leading_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
    return PieceVocabulary(piece_bytes, scores, byte_ids, leading_space)


def sample_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    *,
    text: str = "text",
    key: str = "doc_id",
    alpha: float = 0.3,
    seed: int = 0,
) -> DataFrame:
    """Add one sampled segmentation of each full text as ``piece_ids``, with its ``log_prob``.

    ``round_trip`` is true if decoding the ids reproduces the text byte for byte. An ``alpha`` of 0
    samples segmentations uniformly, and a large value almost always picks the most likely one.
    Sampling depends only on the text, the row's ``key`` and ``seed``, so duplicate rows and retried
    tasks get the same ids; use a different seed for each epoch. A null key is treated like any
    other key. Texts are not normalized, and null or empty texts have no pieces. All rows and other
    columns are preserved; existing columns with the output names are overwritten.
    """

    def sample_batch(column: pa.Array, seeds: pa.Array) -> list:
        texts = RaggedArray.from_binary(column)
        ids, log_probability = sample_segmentations(
            vocabulary, texts, seeds.to_numpy(), alpha
        )
        round_trip = pc.equal(vocabulary.decode(ids).to_binary(), texts.to_binary())
        return [ids.to_list(), log_probability, round_trip]

    row_seed = F.xxhash64(F.col(key).cast("string"), F.lit(seed))
    schema = "piece_ids array<int>, log_prob double, round_trip boolean"
    return annotate(docs, schema, lambda: sample_batch, utf8(text), row_seed)


def decode_pieces(
    df: DataFrame, vocabulary: PieceVocabulary, ids: str = "piece_ids"
) -> DataFrame:
    """Decode piece ids into a ``decoded`` text column; the exact inverse of :func:`sample_pieces`.

    A null array is treated as empty. Null, unknown and control ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD. All rows and other columns are preserved; an existing
    ``decoded`` column is overwritten.
    """

    def decode_batch(column: pa.Array) -> tuple[pa.Array]:
        input_ids = RaggedArray.from_list(column)
        valid_ids = input_ids.where(
            (input_ids.values >= 0) & (input_ids.values < len(vocabulary.spellings))
        )
        return (
            vocabulary.decode(
                RaggedArray(valid_ids.values.astype(np.intp), valid_ids.offsets)
            ).to_binary(),
        )

    decoded_df = annotate(
        df, "decoded binary", lambda: decode_batch, F.col(ids), slice_bytes=2**18
    )
    return decoded_df.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )
