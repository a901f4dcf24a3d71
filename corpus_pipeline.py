"""Four-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. The
first three stages only filter rows. Documents with null text have no language, so the first stage
drops them. See each operator's docstring for how it handles edge cases when run on its own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm import language, near_duplicates, packing, quality, queries
from tiercast.llm.batches import use_small_batches
from tiercast.llm.frames import pack_record, unpack_record
from tiercast.runtime.workspace import materialize_to_parquet

MIN_LANGUAGE_SCORE = 0.9


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages labelled in ``docs``."""
    use_small_batches(spark)
    model = language.fit_language_model(docs)
    scored_df = language.identify_language(docs.select(pack_record(), "text"), model)
    return unpack_record(scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE), [])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality check or the rules calibrated on the labels."""
    return quality.drop_low_quality(
        docs, queries.read_corpus_table(spark, sf_dir, "labels")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID per cluster."""
    use_small_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a packed sequence."""
    use_small_batches(spark)
    pieces_df = queries.document_pieces(docs)
    return packing.pack_pieces(
        pieces_df, queries.SEQUENCE_TOKENS, packing.count_packing_groups(docs)
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_class),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), stage_name)
    return docs
