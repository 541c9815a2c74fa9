"""Predefined queries over a directory containing the ``documents``, ``embeddings`` and ``labels`` tables.

Each query takes ``(spark, data_dir)`` and applies one operator to a whole table. Queries that write files use a
new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, get, lit, sha2

from bagwarden.llm.embeddings import cluster_embeddings
from bagwarden.llm.jaccard import cluster_by_jaccard
from bagwarden.llm.licenses import with_licenses
from bagwarden.llm.mixing import (
    assign_cyclic_weights,
    plan_mix,
    with_repetitions,
    compute_word_counts,
)
from bagwarden.llm.packing import ID_BYTES, pack_documents, explode_pieces
from bagwarden.llm.quality import MIN_SCORE, fit_quality_model, with_quality_score
from bagwarden.llm.sharding import document_bytes, write_shards
from bagwarden.llm.token_counts import load_unigram_model, with_token_count
from bagwarden.llm.token_ids import TextEncoder, resolve_tokenizer_path
from bagwarden.llm.training_order import read_training_set, write_training_set
from bagwarden.session import new_work_folder
from bagwarden.sources.tables import get_table_path

SOURCE_WEIGHTS = (5, 2, 1)
TOLERATED_PADDING = 0.02
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate that is true when ``doc_id`` is in the 25% holdout set used for evaluation."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2, lit(False)
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out())


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.9 over three-word shingles."""
    return cluster_by_jaccard(
        read_corpus_table(spark, data_dir, "documents"), width=3, similarity=0.9
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized data mix, capped at three epochs."""
    word_counts_df = compute_word_counts(
        read_corpus_table(spark, data_dir, "documents")
    )
    mix_df = with_repetitions(
        word_counts_df,
        plan_mix(word_counts_df, assign_cyclic_weights(word_counts_df, SOURCE_WEIGHTS)),
    )
    n_sampled_words = (col("size") * col("mix.repetitions")).alias("taken")
    return mix_df.select(
        "doc_id",
        "size",
        "mix.source_size",
        "mix.target",
        n_sampled_words,
        "mix.repetitions",
        "source",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    path = tokenizer_path or resolve_tokenizer_path(BYTE_PAIR_TOKENIZER)
    pieces_df = explode_pieces(
        pack_documents(docs_df, path, tolerated_padding=TOLERATED_PADDING)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, using a model trained without the holdout set."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = with_quality_score(
        docs_df, fit_quality_model(docs_df, training_labels(spark, data_dir))
    )
    prediction = (col("score") >= MIN_SCORE).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        prediction.alias("predicted"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings at a cosine similarity threshold of 0.95, flagging one to keep per cluster."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def training_shards(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    shuffle_key: str = "epoch-0",
) -> DataFrame:
    """Write the packed corpus as token shards in training order.

    Returns one row per slot, with a checksum of the token ids read back from storage.
    """
    path = tokenizer_path or resolve_tokenizer_path(BYTE_PAIR_TOKENIZER)
    output_dir = new_work_folder(spark, "training-set")
    packed_df = pack_documents(read_corpus_table(spark, data_dir, "documents"), path)
    sequences_df = packed_df.select(
        "sequence_id", col("pieces.doc_id").alias("doc_ids"), "ids"
    )
    index_df = write_training_set(
        sequences_df, output_dir, shuffle_key, TextEncoder(path).vocabulary_size
    )
    summary_exprs = (
        "slot",
        f"length(ids) DIV {ID_BYTES} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )
    return index_df.join(
        read_training_set(spark, output_dir).selectExpr(*summary_exprs), "slot"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best licence match and passage (null if none), plus all detected licences."""
    scanned_df = with_licenses(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    matches_df = scanned_df.select(
        "doc_id",
        get("licenses", 0).alias("best"),
        col("licenses.license").alias("licenses"),
    )
    return matches_df.select("doc_id", "best.*", "licenses")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards with a 32 MiB size limit.

    Returns one row per document read back from storage, with its shard, size and text checksum.
    """
    stored_df = write_shards(
        read_corpus_table(spark, data_dir, "documents"),
        new_work_folder(spark, "shards"),
    )
    digest = sha2(col("text").cast("string"), 256)
    return stored_df.select(
        "doc_id", "shard", document_bytes().alias("bytes"), digest.alias("text_sha256")
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a unigram model, by default with a 32,000-piece vocabulary."""
    model = load_unigram_model(model_path or resolve_tokenizer_path(PIECE_TOKENIZER))
    return with_token_count(
        read_corpus_table(spark, data_dir, "documents"), model
    ).select("doc_id", "n_tokens")
