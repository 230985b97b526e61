"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
but the last return the ``documents`` schema, with ``n_chars`` recomputed wherever the text may
have changed. Extra columns are dropped, a null ``lang`` or ``source`` is passed through, texts
are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, crc32, length

from quotemill.llm.credentials import scan_credentials
from quotemill.llm.jaccard import jaccard_classes
from quotemill.llm.line_quality import clean_documents
from quotemill.llm.packing import split_into_pieces, pack_pieces
from quotemill.llm.substrings import remove_repeats
from quotemill.llm.tables import DOCUMENT_COLUMNS, read_table, stored
from quotemill.llm.tokenizer import with_byte_bpe_ids
from quotemill.operators.joins import broadcast_if_small


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip menus, footers and noise, and drop documents that fail the quality rules.

    Null and empty texts are dropped. Duplicate rows and rows with a null id are evaluated as usual.
    """
    cleaned_df = clean_documents(docs.select(*DOCUMENT_COLUMNS))
    return _replace_text(cleaned_df.filter("kept"), "clean_text")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Clusters are connected components at 80% Jaccard similarity over five-word shingles. Duplicate
    rows are reduced to one. Null and empty texts and rows with a null id are not clustered and are
    always kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    clusters = jaccard_classes(docs, shingle_words=5, threshold=0.8)
    id_flags = clusters.groupBy(col("doc_id").alias("id")).agg(
        bool_or(~col("doc_id").eqNullSafe(col("component_id"))).alias("is_surplus"),
        (count("*") > 1).alias("is_repeated"),
    )

    def join_flagged_ids(condition: str, how: str) -> DataFrame:
        flagged_ids = broadcast_if_small(id_flags.filter(condition).select("id"))
        return docs.join(flagged_ids, col("doc_id").eqNullSafe(col("id")), how)

    # Deduplicate only rows with a duplicate id, and on all columns, so a hot id can't cause skew.
    deduplicated_df = join_flagged_ids(
        "is_repeated AND NOT is_surplus", "left_semi"
    ).distinct()
    return join_flagged_ids("is_repeated OR is_surplus", "left_anti").unionByName(
        deduplicated_df
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 words or more, keeping each in the document with the lowest id.

    Documents that lose all their words are dropped. Null and empty texts and rows with a null id
    pass through unchanged, and duplicate rows are not matched against each other.
    """
    deduplicated_df = remove_repeats(docs.select(*DOCUMENT_COLUMNS), min_words=50)
    all_words_removed = (col("n_removed") > 0) & (col("n_removed") == col("n_words"))
    return _replace_text(deduplicated_df.filter(~all_words_removed), "text")


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. Keep all rows, even null, empty or duplicate ones."""
    return _replace_text(
        scan_credentials(docs.select(*DOCUMENT_COLUMNS)), "redacted_text"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk each row, and pack the chunks and their ``ids`` into 1,024-token sequences.

    A null or empty text yields one chunk holding only the end token. Duplicate rows and rows with
    a null id are packed as usual.
    """
    chunks = split_into_pieces(with_byte_bpe_ids(docs.select("doc_id", "text")))
    return pack_pieces(chunks).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_prose),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_credentials),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _replace_text(docs: DataFrame, text_col: str) -> DataFrame:
    updated_cols = {"text": col(text_col), "n_chars": length(text_col).cast("long")}
    return docs.withColumns(updated_cols).select(*DOCUMENT_COLUMNS)
