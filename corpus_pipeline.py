"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the table directory, and processes the
full output of the previous stage. All stages but the last preserve their input columns, including
extra columns with any name. Long texts are not truncated, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from lossrun.llm.batches import preserve_batch_size
from lossrun.llm.language_id import fit_language_models, identify_language
from lossrun.llm.line_quality import label_lines
from lossrun.llm.near_duplicates import drop_near_duplicates
from lossrun.llm.packing import pack_documents
from lossrun.llm.queries import PACKING_TOKENIZER, get_line_model, read_table
from lossrun.llm.repeated_spans import remove_repeated_spans
from lossrun.llm.vocabularies import resolve_tokenizer_path
from lossrun.sources.scratch import discard_materialized, run_stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language models and drop texts that match no language, are null or have no letters.

    Rows with a null ``lang`` are excluded from training but still classified. Duplicate rows are
    all used for training and are kept or dropped together, however a language tie is broken.
    """
    classified = identify_language(_nest_document(docs), fit_language_models(docs))
    return classified.where("NOT rejected").select("document.*")


def keep_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive or mostly boilerplate, without editing any.

    The content share threshold is inclusive, and duplicate rows are kept or dropped together.
    """
    labeled = label_lines(_nest_document(docs), get_line_model(spark, docs, sf_dir))
    return labeled.where("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, with the lowest id. Keep all texts without words."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of at least 200 bytes and update ``n_chars`` for the modified rows.

    No rows are dropped, even if their text becomes empty, and null text stays null. Spans shared by
    duplicate rows count as repeats, and every occurrence is removed, including the first.
    """
    deduplicated = remove_repeated_spans(_nest_document(docs), whole_characters=True)
    text = col("remaining").cast("string")
    document = col("document")
    updated_document = document.withField("text", text)
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        updated_document = updated_document.withField("n_chars", length)
    output_document = when(size("spans") > 0, updated_document).otherwise(document)
    return deduplicated.select(output_document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents into token id chunks and pack them into 1024-token sequences.

    Null or empty text produces only the end-of-text token. Duplicate rows are packed separately,
    and chunks of equal length are packed in id order.
    """
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_quality", keep_content),
    ("near_duplicates", keep_one_of_each),
    ("repeated_spans", cut_repeated_passages),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output as Parquet.

    Intermediate tables are deleted after each stage, so only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    to_discard = []
    with preserve_batch_size(spark):
        for _, stage in STAGES:
            docs = run_stage(spark, partial(stage, spark, docs, sf_dir))
            discard_materialized(*to_discard)
            to_discard = [docs]
    return docs


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select id and text, and nest the full row in ``document`` so operators can't overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("document"))
