"""Jobs that run each corpus operator on a directory of tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    when,
)

from lossrun.llm.alignment import align_tokens
from lossrun.llm.batches import sanitize_utf8
from lossrun.llm.collocations import find_collocations
from lossrun.llm.crf import LinearChainCRF
from lossrun.llm.first_fit import pack_first_fit
from lossrun.llm.id_pairs import score_links
from lossrun.llm.language_id import fit_language_models, identify_language
from lossrun.llm.line_quality import PRIOR_MODEL, fit_line_model, label_lines
from lossrun.llm.merge_dropout import SentencePieceTables, decode_pieces, encode_pieces
from lossrun.llm.near_duplicates import find_near_duplicates
from lossrun.llm.packing import pack_documents
from lossrun.llm.repeated_spans import remove_repeated_spans, removed_bytes
from lossrun.llm.sharding import shuffle_into_shards
from lossrun.llm.token_counts import count_tokens, read_word_pieces
from lossrun.llm.tokenizer_pair import TokenizerPair
from lossrun.llm.vantage_search import build_index, search
from lossrun.llm.vocabularies import resolve_tokenizer_path
from lossrun.llm.warc import capture_key, fetch_records, payload_digest, write_archive
from lossrun.sources.files import exists
from lossrun.sources.scratch import new_run_folder

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_END_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``name.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_line_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> LinearChainCRF:
    """Fit the line model on the ``labels`` table, or return the prior if the table is missing."""
    if not exists(spark, f"{data_dir}/labels.parquet"):
        return PRIOR_MODEL
    return fit_line_model(docs, read_table(spark, data_dir, "labels"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, boilerplate lines and quality filter result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return label_lines(docs, get_line_model(spark, docs, data_dir)).drop("text")


def merge_dropout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each text with 10% BPE dropout and report whether decoding is lossless."""
    model = SentencePieceTables(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decode_pieces(encode_pieces(docs, model), model).select(
        "doc_id",
        "ids",
        coalesce(array_size("ids"), lit(0)).cast("long").alias("n_tokens"),
        "n_skipped",
        col("decoded").eqNullSafe(col("text")).alias("lossless"),
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 50, relaxation: float = 3.0
) -> DataFrame:
    """Find five approximate nearest neighbours per embedding with id divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % query_every == 0)
    return search(build_index(vectors), queries, k=5, relaxation=relaxation)


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 200+ bytes and report removal stats and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    remaining = coalesce("remaining", lit(b""))
    return remove_repeated_spans(docs).select(
        "doc_id",
        (octet_length(remaining) + removed_bytes()).alias("n_bytes"),
        removed_bytes().alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(remaining, 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    word_pieces = read_word_pieces(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return count_tokens(docs, word_pieces).drop("text")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third marked ``held_out`` from training."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_table(spark, data_dir, "documents")
    models = fit_language_models(docs.where(~is_held_out))
    texts = docs.select("doc_id", is_held_out.alias("held_out"), "text")
    return identify_language(texts, models).drop("text")


def uniform_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents uniformly into 16 shards of equal row count and return their positions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text_bytes = coalesce("text", lit("")).cast("binary")
    return shuffle_into_shards(docs, shards=16).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive pages in ``output_dir``, fetch each through the index and summarize the records."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = output_dir or new_run_folder(spark, "warc_round_trip")
    write_archive(pages, archive_dir)
    return fetch_records(
        pages, archive_dir, capture_key(sanitize_utf8("url"), col("page_id"))
    ).select(
        "page_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        payload_digest(col("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication retains it."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token training sequences and return each chunk's position."""
    docs = read_table(spark, data_dir, "documents")
    packed = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 two- and three-word collocations for each language."""
    return find_collocations(read_table(spark, data_dir, "documents"))


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each text's byte-level and SentencePiece tokens and score the links by frequency."""
    paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in (PACKING_TOKENIZER, PIECE_MODEL)
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = align_tokens(docs, TokenizerPair(*paths)).withColumn(
        "groups_sha256", digest
    )
    return score_links(aligned.drop("text", "groups")).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
        "n_group_links",
    )


def first_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents first-fit into 2048-token training sequences and return chunk positions."""
    docs = read_table(spark, data_dir, "documents")
    packed = pack_first_fit(
        docs, resolve_tokenizer_path(WORD_END_TOKENIZER, tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
