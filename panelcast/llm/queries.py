"""Named queries that apply each operator to a whole table and report compact, comparable results.

Queries that tokenize accept a directory of tokenizer files, which defaults to `TOKENIZER_DIR`.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import packing, token_files
from panelcast.llm.byte_bpe import BytePairCodec, encode_documents
from panelcast.llm.collocations import mine_collocations
from panelcast.llm.documents import DOCUMENTS, EMBEDDINGS, LABELS, select_texts
from panelcast.llm.exact_dedup import find_exact_duplicates
from panelcast.llm.jaccard_join import JaccardJoin
from panelcast.llm.nearest_neighbors import VectorIndex
from panelcast.llm.pii import PiiScanner
from panelcast.llm.pii_candidates import RULE_KINDS
from panelcast.llm.pii_examples import generate_synthetic_examples
from panelcast.llm.quality import score_quality, trusted_documents
from panelcast.llm.secret_scan import RULES, SecretScanner
from panelcast.llm.sharding import assign_shards, compute_shard_id
from panelcast.llm.spans import Scanner, find_spans
from panelcast.llm.tokenizing import DocumentEncoder, tokenizer_file
from panelcast.llm.top_products import VectorNormIndex
from panelcast.llm.vector_codes import compress_vectors
from panelcast.operators.skew import with_group_stats
from panelcast.sources.scratch import create_temp_dir, materialize_parquet

NUM_SHARDS = 24


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and connected component at 80% Jaccard similarity."""
    return JaccardJoin.of(DOCUMENTS.load(spark, data_dir)).components().drop("text_key")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches by inner product for each embedding with an id divisible by 20."""
    vectors = EMBEDDINGS.load(spark, data_dir)
    return VectorIndex.build(vectors).search(vectors.where("vec_id % 20 = 0"), count=20)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec.from_file(
        tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return encode_documents(DOCUMENTS.load(spark, data_dir), codec, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document."""
    return _build_span_report(DOCUMENTS.load(spark, data_dir), SecretScanner(), RULES)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2048-token training sequences and return each chunk's position."""
    encoder = DocumentEncoder.from_file(
        tokenizer_file("byte_bpe_50k.json", tokenizer_dir), 0
    )
    chunks = packing.chunk_documents(DOCUMENTS.load(spark, data_dir), encoder)
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def personal_data_spans(
    spark: SparkSession, data_dir: str, detector_path: str | None = None
) -> DataFrame:
    """Report each document's PII spans, loading a saved detector if given or fitting a new one."""
    if detector_path:
        scanner = PiiScanner.load(spark, detector_path)
    else:
        scanner = PiiScanner.fit(generate_synthetic_examples(spark))
    return _build_span_report(DOCUMENTS.load(spark, data_dir), scanner, RULE_KINDS)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(DOCUMENTS.load(spark, data_dir)).drop("text_key")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot by id, and report its shard if one more were added."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    records = DOCUMENTS.load(spark, data_dir).select(
        "doc_id",
        (F.octet_length(content).cast("long") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    # Row numbering samples its input before reading it, so materialize to compute checksums once.
    sharded = assign_shards(
        materialize_parquet(records, "records"),
        ["doc_id"],
        NUM_SHARDS,
        ["size", "text_crc32"],
    )
    return sharded.withColumn(
        "grown_shard", compute_shard_id(["doc_id"], NUM_SHARDS + 1)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted documents, and its `kept` flag."""
    docs = DOCUMENTS.load(spark, data_dir)
    trusted_docs = trusted_documents(docs, LABELS.load(spark, data_dir))
    return score_quality(docs, trusted_docs).drop("text_key")


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to seekable token files, then read them back and summarize each one."""
    encoder = DocumentEncoder.from_file(
        tokenizer_file("word_bpe_49k.json", tokenizer_dir), 1
    )
    output_dir = create_temp_dir(spark, "tokens")
    token_files.write_token_files(DOCUMENTS.load(spark, data_dir), output_dir, encoder)
    documents = token_files.read_token_files(spark, output_dir)
    return documents.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's eight-part code, its quantization error and its label's total error."""
    codes, codebooks = compress_vectors(
        EMBEDDINGS.load(spark, data_dir), carry=["label"]
    )
    label_error = F.try_sum("error").alias("label_error")
    return with_group_stats(codes, ["label"], ["vec_id", "code"], label_error).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2000 collocations of two to five words, by association score."""
    return mine_collocations(DOCUMENTS.load(spark, data_dir))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 integer inner products per embedding with an id divisible by 100."""
    vectors = EMBEDDINGS.load(spark, data_dir)
    return VectorNormIndex.build(vectors).search(
        vectors.where("vec_id % 100 = 0"), count=10
    )


def _build_span_report(
    docs: DataFrame, scanner: Scanner, rule_kinds: Iterable[str]
) -> DataFrame:
    """Report each document's rule-based span counts and digest, and all spans as `kind:start:end`."""
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return find_spans(select_texts(docs), scanner).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in rule_kinds),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
