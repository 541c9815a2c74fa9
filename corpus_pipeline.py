"""Pipeline that turns raw documents into packed training sequences: filter, deduplicate, mix, pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Every stage
except the last preserves its input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from bagwarden.llm.jaccard import drop_near_duplicates
from bagwarden.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    plan_mix,
    compute_word_counts,
)
from bagwarden.llm.packing import pack_documents, explode_pieces
from bagwarden.llm.quality import fit_quality_model, keep_good_documents
from bagwarden.llm.queries import (
    BYTE_PAIR_TOKENIZER,
    SOURCE_WEIGHTS,
    TOLERATED_PADDING,
    read_corpus_table,
    training_labels,
)
from bagwarden.llm.token_ids import resolve_tokenizer_path
from bagwarden.session import write_work_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled documents in ``sf_dir``.

    Only the text is scored, with null treated as empty, so duplicate rows are all kept or all dropped.
    """
    model = fit_quality_model(
        read_corpus_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return keep_good_documents(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster linked by a Jaccard similarity of at least 0.8 over five-word shingles.

    Duplicate rows are kept once. Texts with no words are not clustered and are retained.
    """
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to cyclic source weights of 5, 2 and 1, capped at three epochs.

    Upsampled copies keep their ``doc_id``. The null source sorts last, and sources with no words are dropped.
    """
    word_counts = compute_word_counts(docs)
    return apply_mix(
        docs, plan_mix(word_counts, assign_cyclic_weights(word_counts, SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 1,024-token sequences. Return one row per piece, with its IDs.

    Null or empty text yields only the end-of-text token. Short documents are not split unless padding would exceed 2%.
    """
    return explode_pieces(
        pack_documents(
            docs,
            resolve_tokenizer_path(BYTE_PAIR_TOKENIZER),
            tolerated_padding=TOLERATED_PADDING,
        )
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, writing each result as Parquet to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_work_table(stage(spark, docs, sf_dir))
    return docs
