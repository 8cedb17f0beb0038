"""Entry points that run each corpus operator with production settings on a full table in a data directory.

The input tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
``toxic``) and ``embeddings`` (``vec_id``, ``embedding``, ``label``). Jobs that fit a model exclude one
fold of the documents from training and flag it as ``held_out`` for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.context_mixing import (
    SCORES_SCHEMA,
    fit_context_model,
    make_text_scorer,
)
from shelfwatch.llm.drift_kmeans import cluster_vectors, select_initial_centroids
from shelfwatch.llm.frames import (
    BATCH_SETTINGS,
    session_defaults,
    materialize_shared,
    word_count,
)
from shelfwatch.llm.hard_negatives import mine_hard_negatives
from shelfwatch.llm.jaccard_join import jaccard_components
from shelfwatch.llm.kd_search import top_k
from shelfwatch.llm.language_mixture import fit_language_model, identify_languages
from shelfwatch.llm.license_scan import scan_licenses
from shelfwatch.llm.line_quality import clean_lines, text_statistics
from shelfwatch.llm.ring_sharding import HashRing, write_shards
from shelfwatch.llm.source_mixing import apply_mix, assign_cyclic_weights, plan_mix
from shelfwatch.llm.token_batches import build_token_sequences
from shelfwatch.llm.token_store import read_token_store, write_token_store
from shelfwatch.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from shelfwatch.llm.toxicity import score_toxicity
from shelfwatch.llm.toxicity_training import fit_toxicity_model
from shelfwatch.llm.vectors import quantize_embeddings
from shelfwatch.llm.word_counts import word_scores
from shelfwatch.operators.relational import join_summary, repartition_small_scan
from shelfwatch.sinks.folders import resolve_output_folder

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def load_word_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the production tokenizer from ``tokenizer_dir``, falling back to TOKENIZER_DIR."""
    return TextEncoder(
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
        by_word=True,
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "text", *extra_columns
        ),
        "doc_id",
    )


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for membership in ``fold``. A document with a null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components at 90% Jaccard similarity of three-word shingles."""
    components_df = jaccard_components(
        _read_documents(spark, data_dir), width=3, percent=90
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "class_id")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag the documents that pass the length, repetition and line-cleaning filters."""
    documents_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    return clean_lines(text_statistics(documents_df)).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words AS base_failed",
        "accepted AND NOT base_failed AS kept",
        *(
            "n_navigation_lines",
            "n_boilerplate_lines",
            "n_punctuation_lines",
            "lost_share",
        ),
        "crc32(clean_text) AS clean_crc32",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by inner product, quantized to steps of 1/256."""
    vectors_df = quantize_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), 256
    )
    return top_k(vectors_df, vectors_df.filter("vec_id % 50 = 0"), k=5)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under context mixing and an add-one-smoothed unigram baseline."""
    documents_df = _read_documents(spark, data_dir).withColumn(
        "held_out", _is_in_fold(2, 7)
    )
    train_df = documents_df.filter("NOT held_out")
    with session_defaults(spark, BATCH_SETTINGS):
        scored_df = word_scores(
            documents_df,
            train_df,
            beside=[
                (make_text_scorer(spark, fit_context_model(train_df)), SCORES_SCHEMA)
            ],
        )
    return scored_df.selectExpr(
        *("doc_id", "held_out", "n_tokens", "n_known", "train_tokens"),
        *("word_score AS base_score", "log10_probability AS score", "bits_per_byte"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and the proportion of each language it contains."""
    documents_df = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _is_in_fold(0, 5)
    )
    predictions_df = identify_languages(
        documents_df, fit_language_model(documents_df.filter("NOT held_out"))
    )
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "language AS lang_pred",
        "confidence AS score",
        "languages",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, with at most three copies each."""
    sizes_df = _read_documents(spark, data_dir, "source").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    sizes_df = materialize_shared(sizes_df, "document_sizes")
    mixed_df = apply_mix(
        sizes_df,
        plan_mix(
            sizes_df,
            assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS),
            share=1.0,
            max_copies=3,
        ),
    )
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    documents_df = _read_documents(spark, data_dir).withColumn(
        "held_out", _is_in_fold(2, 4)
    )
    model = fit_toxicity_model(
        documents_df,
        read_corpus_table(spark, data_dir, "labels").filter(~_is_in_fold(2, 4)),
    )
    return score_toxicity(documents_df, model).selectExpr(
        *(
            "doc_id",
            "held_out",
            "toxicity AS score",
            f"int(toxicity >= {TOXICITY_THRESHOLD}D) AS predicted",
        ),
        *("worst_margin", "n_toxic_sentences"),
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read each back by id and report its offset and checksum."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    path = f"{resolve_output_folder(spark, output_dir, 'token_export')}/tokens"
    write_token_store(documents_df, path, load_word_encoder(tokenizer_dir))
    return read_token_store(documents_df, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence notices in each document and return the licences with supporting evidence."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def training_batches(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split all documents into sequences of token ids and batch them to minimize padding."""
    return build_token_sequences(
        _read_documents(spark, data_dir), load_word_encoder(tokenizer_dir)
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three iterations of k-means (k=16) on the 64-dimensional embeddings, quantized to steps of 1/64."""
    vectors_df = quantize_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), 64
    )
    result = cluster_vectors(
        vectors_df, select_initial_centroids(vectors_df, k=16, dimensions=64), rounds=3
    )
    clusters_df = result.clusters.withColumn(
        "centroid_sha256", F.expr("sha2(array_join(centroid, ','), 256)")
    )
    return result.assignments.join(F.broadcast(clusters_df), "cluster").selectExpr(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        f"{result.inertia}L AS inertia",
        "centroid_sha256",
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to 16 shards balanced by row count, and report each document's location and checksum."""
    path = f"{resolve_output_folder(spark, output_dir, 'document_shards')}/shards"
    return write_shards(
        read_corpus_table(spark, data_dir, "documents"), path, HashRing(shards=16)
    ).selectExpr(
        *(
            "doc_id",
            "coalesce(octet_length(text), 0) + 1L AS size",
            "crc32(coalesce(text, '')) AS text_crc32",
        ),
        *("'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard", "home_shard"),
    )


def training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build triples for every fiftieth embedding from its top five positives, with three hard negatives each."""
    return build_training_triples(read_corpus_table(spark, data_dir, "embeddings"))


def build_training_triples(embeddings_df: DataFrame) -> DataFrame:
    """Build ``training_triples`` from any labelled embeddings, quantized to steps of 1/256.

    A hard negative must score between 50% and 95% of the positive's score.
    """
    vectors_df = quantize_embeddings(embeddings_df, 256)
    return mine_hard_negatives(
        vectors_df,
        F.expr("vec_id % 50 = 0"),
        positives=5,
        negatives=3,
        percent=(50, 95),
    )
