"""Training batches with their token ids: texts are encoded once, and ``length_buckets`` places the sequences.

The ids are stored in the shared folder as they are made. The batches are planned on lengths alone, and the
ids then pass through one shuffle, once for each document however often it is repeated.

Odd input: a null text is empty and has just the end id. Texts are encoded whole and cut, never truncated.
Rows with the same id and text are numbered as copies and all packed; a null id is an id. Other columns are
ignored. An empty table gives an empty one. Reruns agree.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.frames import BATCH_SETTINGS, session_defaults, materialize_shared
from shelfwatch.llm.length_buckets import bucket_batches
from shelfwatch.llm.tokenizing import TextEncoder, encode_texts


def build_token_sequences(
    documents: DataFrame, encoder: TextEncoder, **options: int
) -> DataFrame:
    """The rows of ``bucket_batches`` with these ``options`` for ``doc_id`` and ``text``, each with its ``ids``.

    Those are the bytes of ``n_tokens`` numbers of the encoder's ``id_type``.
    """
    # Ids may repeat, so a document is named by its id and text together.
    texts = documents.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"),
        "text",
    )
    with session_defaults(documents.sparkSession, BATCH_SETTINGS):
        encoded = materialize_shared(
            encode_texts(texts, encoder).drop("text"), "token_ids"
        )
    sequences = bucket_batches(encoded, **options)
    width = encoder.id_type.itemsize
    filled = sequences.join(
        encoded.select("doc_id", "ids").dropDuplicates(["doc_id"]), "doc_id"
    )
    own_ids = F.expr(
        f"substring(ids, int({width} * start + 1), int({width} * n_tokens))"
    )
    return filled.withColumns({"doc_id": F.col("doc_id.doc_id"), "ids": own_ids})


def build_padded_batches(
    sequences: DataFrame, id_type: np.dtype, pad_id: int = 0
) -> DataFrame:
    """A row for each batch of ``token_sequences``: ``batch_id``, ``bucket_length``, ``doc_ids``, ``lengths``, ``ids``.

    ``ids`` has a row of ``bucket_length`` numbers for each sequence, in the order of their slots; see ``id_matrix``.
    No group is larger than the token budget.
    """
    padding = np.array(pad_id, id_type).tobytes()
    members = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "n_tokens", "ids"))
    )
    batches = sequences.groupBy("batch_id", "bucket_length").agg(
        members.alias("members")
    )
    rows = f"transform(members.ids, ids -> hex(rpad(ids, int({len(padding)} * bucket_length), X'{padding.hex()}')))"
    return batches.selectExpr(
        *(
            "batch_id",
            "bucket_length",
            "members.doc_id AS doc_ids",
            "members.n_tokens AS lengths",
        ),
        f"unhex(array_join({rows}, '')) AS ids",
    )


def to_id_matrix(batch: Mapping) -> np.ndarray:
    """The ids in a row of ``padded_batches`` as a matrix. It needs no session, so a training process can call it."""
    shape = len(batch["lengths"]), batch["bucket_length"]
    return np.frombuffer(
        batch["ids"], f"<u{len(batch['ids']) // (shape[0] * shape[1])}"
    ).reshape(shape)
