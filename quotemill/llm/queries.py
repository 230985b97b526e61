"""Named queries that run each corpus operator on a full table and hash large outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from quotemill.llm.credentials import scan_credentials
from quotemill.llm.embeddings import cluster_embeddings
from quotemill.llm.expressions import words
from quotemill.llm.jaccard import jaccard_classes
from quotemill.llm.line_quality import RULES, clean_documents
from quotemill.llm.packing import split_into_pieces, pack_pieces
from quotemill.llm.sentence_pieces import PieceModel, with_piece_ids
from quotemill.llm.substrings import remove_repeats
from quotemill.llm.tables import read_table
from quotemill.llm.token_files import read_token_files, write_token_files
from quotemill.llm.tokenizer import ID_TYPE, resolve_tokenizer_path, with_byte_bpe_ids
from quotemill.llm.toxicity import fit_toxicity, with_toxicity
from quotemill.session import new_scratch_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Finding kinds detected by a single pattern. ``credential_findings`` counts and hashes these.
BASE_KINDS = ("assign", "access", "hex")


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each one's offset, length and checksum."""
    output_path = new_scratch_path(spark)
    write_token_files(
        with_byte_bpe_ids(_read_texts(spark, data_dir), tokenizer_dir), output_path
    )
    documents = read_token_files(spark, output_path)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's sequence and offset."""
    pieces = split_into_pieces(
        with_byte_bpe_ids(_read_texts(spark, data_dir), tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by Jaccard similarity >= 0.85 on four-word shingles."""
    return jaccard_classes(
        _read_texts(spark, data_dir), shingle_words=4, threshold=0.85
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = PieceModel(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    return with_piece_ids(_read_texts(spark, data_dir), model).select(
        "doc_id",
        (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
        "round_trip",
        "ids",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in an earlier document; return word counts and a hash of the rest."""
    deduplicated = remove_repeats(_read_texts(spark, data_dir), min_words=13)
    text_hash = sha2(array_join(words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with the same label transitively by cosine similarity >= 0.93."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, excluding the ``held_out`` third of labels from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = _read_texts(spark, data_dir)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans as ``kind:start:end``, with counts per base kind."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    return scan_credentials(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filters."""
    return clean_documents(_read_texts(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept"),
        *(f"n_{rule}_lines" for rule in RULES),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
