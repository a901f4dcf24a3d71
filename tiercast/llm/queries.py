"""Queries that run each corpus operator with default settings on a data directory's full tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm import (
    bpe,
    html_text,
    language,
    licenses,
    near_duplicates,
    packing,
    quality,
    sharding,
    top_k,
    warc,
)
from tiercast.llm.batches import use_small_batches
from tiercast.llm.frames import text_or_empty
from tiercast.runtime.workspace import new_scratch_path
from tiercast.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 0
NUM_SHARDS = 24
NUM_NEIGHBOURS = 5
QUERY_ID_STEP = 50


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table and configure the session to use small Arrow batches.

    ``table_name`` is one of ``documents``, ``labels``, ``pages`` or ``embeddings``.
    """
    use_small_batches(spark)
    return spark.read.parquet(table_path(data_dir, table_name))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "damage",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text signals and whether it passes its language's certified rules."""
    result = quality.evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return result.documents.select(
        "doc_id", *signal_cols, "base_failed", "kept", "failed_rules"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = bpe.tokenizer_file(WORD_TOKENIZER)
    documents = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode_texts(documents, tokenizer, decode=True).select(
        "doc_id",
        bpe.token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return html_text.extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, labelling each cluster with its smallest id."""
    return near_duplicates.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return licenses.build_license_report(
        documents, licenses.find_license_spans(documents)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of similar byte size, keeping identical texts adjacent."""
    text = text_or_empty().cast("binary")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded = sharding.assign_shards(
        records, F.struct("text_hash", "doc_id"), F.col("size"), NUM_SHARDS
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE into checksummed pieces that each fit a sequence."""
    encoded = bpe.encode_texts(documents, bpe.tokenizer_file(BYTE_TOKENIZER))
    pieces = packing.split_into_pieces(encoded, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's position."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = document_pieces(documents).drop("ids")
    return packing.pack_pieces(
        pieces, SEQUENCE_TOKENS, packing.count_packing_groups(documents)
    )


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", fold.eqNullSafe(2).alias("held_out")
    )
    model = language.fit_language_model(documents.filter(~F.col("held_out")))
    predictions = language.identify_language(documents.drop("lang"), model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for each embedding id divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantise(F.col("embedding")).alias("vector")
    )
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return top_k.top_k_search(query_vectors, vectors, NUM_NEIGHBOURS)
