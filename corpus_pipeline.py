"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve their input columns, regardless of name. Texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.documents import DOCUMENTS, LABELS
from panelcast.llm.exact_dedup import drop_exact_duplicates
from panelcast.llm.jaccard_join import drop_near_duplicates
from panelcast.llm.packing import chunk_documents, pack_pieces
from panelcast.llm.quality import drop_low_quality, trusted_documents
from panelcast.llm.secret_scan import SecretScanner
from panelcast.llm.spans import redact
from panelcast.llm.tokenizing import DocumentEncoder, tokenizer_file
from panelcast.sources.scratch import materialize_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose fluency is below the 1st percentile of those labelled good.

    Null, empty and blank texts are also dropped. Texts at the cutoff are kept, duplicates included.
    """
    return drop_low_quality(docs, trusted_documents(docs, LABELS.load(spark, sf_dir)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id.

    Null and blank texts compare equal, null ids sort last, and identical rows are kept once.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Null and blank texts never match, null ids sort last, and identical rows are kept once.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a marker, keeping all rows. Clean and null texts are unchanged."""
    return redact(docs, SecretScanner())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 2048-token sequences, returning each chunk's token ids and position.

    Null or empty text encodes to just the end token. Rows with null or duplicate ids are all packed.
    """
    encoder = DocumentEncoder.from_file(tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pack_pieces(
        chunk_documents(docs, encoder).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), name)
    return docs
