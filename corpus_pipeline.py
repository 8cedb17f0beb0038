"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes the session, the output of the previous stage, and the input table directory. All
stages except the last pass their input columns through unchanged, regardless of column names.
Every stage processes texts without truncation and returns an empty result for empty input.

The stages apply ``BATCH_SETTINGS``, which do not affect results, unless the session already sets them.
``run`` reverts these settings. A stage called on its own leaves them set, because its result is
evaluated lazily when the caller writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.frames import (
    BATCH_SETTINGS,
    session_defaults,
    materialize_shared,
    word_count,
    workspace,
)
from shelfwatch.llm.jaccard_join import jaccard_components
from shelfwatch.llm.language_mixture import fit_language_model, identify_languages
from shelfwatch.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    load_word_encoder,
)
from shelfwatch.llm.source_mixing import apply_mix, assign_cyclic_weights, plan_mix
from shelfwatch.llm.token_batches import build_token_sequences
from shelfwatch.llm.toxicity import score_toxicity
from shelfwatch.llm.toxicity_training import fit_toxicity_model
from shelfwatch.operators.relational import keep_first, repartition_small_scan

MIN_LANGUAGE_CONFIDENCE = 0.5


def _set_default_batch_sizes(spark: SparkSession) -> None:
    for name, value in BATCH_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def _alias_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Alias all columns except ``required_cols`` by position, so operator outputs cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in required_cols else f"column{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_column_names(aliased_df: DataFrame, docs: DataFrame) -> DataFrame:
    names = [
        f"column{i}" if f"column{i}" in aliased_df.columns else name
        for i, name in enumerate(docs.columns)
    ]
    return aliased_df.select(names).toDF(*docs.columns)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are mostly in one language, using a model trained on their ``lang`` labels.

    Texts that are null or contain no letters are dropped. If no document is labelled, all others are kept.
    Duplicate rows are kept or dropped together.
    """
    _set_default_batch_sizes(spark)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    identified_df = identify_languages(_alias_passthrough_columns(docs, "text"), model)
    return _restore_column_names(
        identified_df.filter(F.col("confidence") >= MIN_LANGUAGE_CONFIDENCE), docs
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Null text is treated as empty. If there are no toxic training examples, all documents are kept.
    Duplicate rows are kept or dropped together.
    """
    _set_default_batch_sizes(spark)
    model = fit_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return _restore_column_names(
        score_toxicity(_alias_passthrough_columns(docs, "text"), model).filter(
            F.col("toxicity") < TOXICITY_THRESHOLD
        ),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each connected component at 80% Jaccard similarity of five-word shingles.

    Rows that share an id are deduplicated by ascending text, nulls last, with the other columns as tie-breakers.
    Rows with no id or no words belong to no component and are kept. Only rows with duplicate ids are sorted.
    """
    _set_default_batch_sizes(spark)
    components_df = jaccard_components(docs, width=5, percent=80).filter(
        "doc_id IS NOT NULL"
    )
    id_stats_df = components_df.groupBy("doc_id").agg(
        F.expr("bool_or(doc_id != component_id) AS goes"), F.count("*").alias("rows")
    )
    duplicate_ids_df = materialize_shared(
        id_stats_df.filter("goes OR rows > 1"), "duplicate_ids"
    )
    aliased_df = _alias_passthrough_columns(docs, "doc_id", "text")
    deduplicated_df = aliased_df.join(duplicate_ids_df, "doc_id", "anti")
    repeated_ids_df = duplicate_ids_df.filter("NOT goes")
    if not repeated_ids_df.isEmpty():
        order_by = [F.asc_nulls_last("text"), F.to_json(F.struct(*aliased_df.columns))]
        deduplicated_df = deduplicated_df.unionByName(
            keep_first(
                aliased_df.join(repeated_ids_df, "doc_id", "semi"), ["doc_id"], order_by
            )
        )
    return _restore_column_names(deduplicated_df, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, emitting zero to three copies of each under its original id.

    Texts with no words are never sampled. Null counts as its own source, and duplicate rows are treated alike.
    """
    _set_default_batch_sizes(spark)
    sized_df = _alias_passthrough_columns(docs, "doc_id", "source", "text").withColumn(
        "size", word_count("text")
    )
    with workspace(spark) as materialize:
        doc_sizes_df = materialize(sized_df.select("doc_id", "source", "size"))
        mix_plans = plan_mix(
            doc_sizes_df,
            assign_cyclic_weights(doc_sizes_df, SOURCE_WEIGHTS),
            share=1.0,
            max_copies=3,
        )
    return _restore_column_names(
        apply_mix(sized_df, mix_plans).withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), "copies"))
        ),
        docs,
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into token id sequences and batch them by length; see ``build_token_sequences``.

    Null text yields only the end token. Duplicate rows are all packed.
    """
    _set_default_batch_sizes(spark)
    return build_token_sequences(docs, load_word_encoder())


STAGES = [
    ("language", keep_identified),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = repartition_small_scan(
        read_corpus_table(spark, sf_dir, "documents"), "doc_id"
    )
    with session_defaults(spark, BATCH_SETTINGS), workspace(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        stage_name, final_stage = STAGES[-1]
        return materialize_shared(final_stage(spark, docs, sf_dir), stage_name)
