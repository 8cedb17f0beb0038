"""Helpers for building small test corpora. All text, including the insults, is synthetic."""

import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)

SYLLABLES = {
    "north": ("th", "an", "er", "ing", "st", "wh", "ly", "ed"),
    "south": ("ción", "que", "ñ", "ado", "rr", "os", "mi", "ja"),
    "east": ("ж", "ка", "ть", "но", "ли", "щ", "ров", "да"),
}
INSULTS = ("numbskull", "dimwit", "blockhead", "nincompoop")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "size",
        "count",
        "row",
        "node",
        "others",
        "place",
        "rank",
        "copy",
        "copies",
        "before",
        "score",
        "start",
    ),
    *(
        "language",
        "confidence",
        "toxicity",
        "n_tokens",
        "shingles",
        "band",
        "weight",
        "held_out",
        "_key",
        "_",
    ),
    *("cluster", "distance", "shard", "slot", "law"),
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def random_words(rng, count, lang="north"):
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_prose(rng, num_sentences, lang="north"):
    return " ".join(
        " ".join(random_words(rng, rng.randint(4, 12), lang)) + "."
        for _ in range(num_sentences)
    )


def insert_words(rng, text, new_words):
    words = text.split(" ")
    for word in new_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def make_documents_df(spark, rows):
    """Build a documents DataFrame from row dicts or plain texts, using a text's index as its ``doc_id``."""
    rows = [
        row if isinstance(row, dict) else {"doc_id": i, "text": row}
        for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA))


def make_edge_case_texts():
    rng = random.Random(1)
    long_text = random_prose(rng, 6000)
    line = random_prose(rng, 3)
    return [
        *(
            None,
            "",
            " \t\n\x0b\x0c\r",
            "123 456 ... !!!",
            "a",
            "A b",
            "a  B\n",
            "É x \x1c y\x00z",
            "😀 😀 😀 😀",
        ),
        *(
            long_text,
            f"{long_text} and more",
            "x" * 50_000,
            "again " * 3000,
            "\n".join([line] * 9),
            "<|endoftext|> it's İ",
        ),
    ]


def make_edge_case_documents():
    rng, rows = random.Random(2), []
    for doc_id in range(150):
        lang = list(SYLLABLES)[doc_id % 3]
        text = insert_words(
            rng,
            random_prose(rng, 10, lang),
            rng.choices(INSULTS, k=3 * (doc_id % 5 == 0)),
        )
        rows.append(
            {
                "doc_id": doc_id,
                "text": text,
                "lang": lang,
                "source": (None, "a", "B", "é")[doc_id % 4],
            }
        )
    rows += [
        {"doc_id": -1 - i, "text": text, "lang": None, "source": "odd"}
        for i, text in enumerate(make_edge_case_texts())
    ]
    return [
        *rows,
        {**rows[1], "doc_id": 2**62},
        {"doc_id": 777, "text": None, "lang": "north", "source": "empty"},
    ]


def write_corpus(folder, rows=(), labels=(), embeddings=()):
    """Write the documents, labels and embeddings tables, with extra columns to test for name collisions."""
    tables = {
        "documents": (rows, DOCUMENTS_SCHEMA),
        "labels": (labels, LABELS_SCHEMA),
        "embeddings": (embeddings, EMBEDDINGS_SCHEMA),
    }
    for name, (records, schema) in tables.items():
        table = pa.Table.from_pylist(list(records), schema)
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array([column] * len(table), pa.string())
            )
        pq.write_table(table, Path(folder, f"{name}.parquet"))
    return str(folder)


def run_sql(data_dir, statement):
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in ("documents", "embeddings"):
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(conn.sql(statement))


def index_by_doc_id(result):
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return {row["doc_id"]: row for row in table.to_pylist()}


def reconstruct_documents(sequences):
    """Reassemble documents from the sequences of all batches and count each ``(doc_id, token_ids)`` pair."""
    tokens_by_copy = defaultdict(list)
    for row in sorted(sequences, key=lambda row: row["start"]):
        tokens_by_copy[row["doc_id"], row["copy"]] += memoryview(row["ids"]).cast("H")
    return Counter(
        (doc_id, tuple(token_ids)) for (doc_id, _), token_ids in tokens_by_copy.items()
    )
