"""Prepare a corpus for training a language model.

Each command reads the Parquet table INPUT and writes to a new directory OUTPUT, so commands can be chained.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at

from bagwarden.llm.embeddings import MIN_COSINE, cluster_embeddings
from bagwarden.llm.fingerprints import IDF_BAND, build_lexicon, with_fingerprint
from bagwarden.llm.jaccard import SHINGLE_WORDS, SIMILARITY, drop_near_duplicates
from bagwarden.llm.licenses import MIN_DICE, with_licenses
from bagwarden.llm.mixing import MAX_EPOCHS, apply_mix, plan_mix, compute_word_counts
from bagwarden.llm.packing import SEQUENCE_TOKENS, pack_documents
from bagwarden.llm.quality import MIN_SCORE, fit_quality_model, keep_good_documents
from bagwarden.llm.sharding import SHARD_BYTES, write_shards
from bagwarden.llm.token_counts import load_unigram_model, with_token_count
from bagwarden.llm.token_ids import TextEncoder
from bagwarden.llm.training_order import write_training_set
from bagwarden.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command."""
    args = _build_parser().parse_args(argv)
    args.command(build_session().read.parquet(args.input), args)


def source_weight(text: str) -> tuple[str, float]:
    """Parse a ``SOURCE=WEIGHT`` argument into a (source, weight) pair."""
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("bagwarden.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *required_options: str, **defaults: float
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in ("input", "output", *required_options):
            subparser.add_argument(f"--{option}", required=True)
        for option, default in defaults.items():
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )
        return subparser

    add_command("filter", _filter, "labels", min_score=MIN_SCORE)
    add_command(
        "deduplicate", _deduplicate, shingle_words=SHINGLE_WORDS, similarity=SIMILARITY
    )
    mix_parser = add_command(
        "mix", _mix, other_weight=1.0, share=1.0, max_epochs=MAX_EPOCHS, seed=0
    )
    mix_parser.add_argument(
        "--weights",
        type=source_weight,
        nargs="+",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    add_command(
        "pack",
        _pack,
        "tokenizer",
        "key",
        sequence_tokens=SEQUENCE_TOKENS,
        end_id=0,
        tolerated_padding=1.0,
    )
    add_command("shard", _shard, limit_bytes=SHARD_BYTES)
    add_command("fingerprint", _fingerprint, min_idf=IDF_BAND[0], max_idf=IDF_BAND[1])
    add_command("scan-licenses", _scan_licenses, min_dice=MIN_DICE)
    add_command("count-tokens", _count_tokens, "model")
    add_command("link-embeddings", _link_embeddings, min_cosine=MIN_COSINE)
    return parser


def _filter(documents: DataFrame, args: argparse.Namespace) -> None:
    """Fit a quality model on the LABELS table, print its rules, and filter documents by score."""
    model = fit_quality_model(
        documents, documents.sparkSession.read.parquet(args.labels)
    )
    print(model)
    keep_good_documents(documents, model, args.min_score).write.parquet(args.output)


def _deduplicate(documents: DataFrame, args: argparse.Namespace) -> None:
    """Keep one document from each cluster of near-duplicates."""
    drop_near_duplicates(documents, args.shingle_words, args.similarity).write.parquet(
        args.output
    )


def _mix(documents: DataFrame, args: argparse.Namespace) -> None:
    """Upsample or downsample documents to match the source weights. Each unlisted source gets OTHER_WEIGHT."""
    counts = compute_word_counts(documents)
    weight_map = create_map(
        *(lit(item) for pair in dict(args.weights).items() for item in pair)
    )
    weight = coalesce(try_element_at(weight_map, "source"), lit(args.other_weight))
    weights = counts.select("source").distinct().withColumn("weight", weight)
    apply_mix(
        documents, plan_mix(counts, weights, args.share, args.max_epochs, args.seed)
    ).write.parquet(args.output)


def _pack(documents: DataFrame, args: argparse.Namespace) -> None:
    """Pack documents into token shards, in an order determined by KEY. Rerun to resume an interrupted job."""
    packed = pack_documents(
        documents,
        args.tokenizer,
        args.sequence_tokens,
        args.end_id,
        args.tolerated_padding,
    )
    sequences = packed.selectExpr("sequence_id", "pieces.doc_id AS doc_ids", "ids")
    vocabulary_size = TextEncoder(args.tokenizer).vocabulary_size
    write_training_set(
        sequences, args.output, args.key, vocabulary_size, args.sequence_tokens
    )


def _shard(documents: DataFrame, args: argparse.Namespace) -> None:
    """Write documents to size-limited shards, with IDs that identify each document's location."""
    write_shards(documents, args.output, args.limit_bytes)


def _fingerprint(documents: DataFrame, args: argparse.Namespace) -> None:
    """Add a fingerprint to each document, using a lexicon built from the input corpus."""
    with_fingerprint(
        documents, build_lexicon(documents, (args.min_idf, args.max_idf))
    ).write.parquet(args.output)


def _scan_licenses(documents: DataFrame, args: argparse.Namespace) -> None:
    """Annotate each document with the licences it references or quotes."""
    with_licenses(documents, min_dice=args.min_dice).write.parquet(args.output)


def _count_tokens(documents: DataFrame, args: argparse.Namespace) -> None:
    """Add a token count to each document, using the SentencePiece model file MODEL."""
    with_token_count(documents, load_unigram_model(args.model)).write.parquet(
        args.output
    )


def _link_embeddings(embeddings: DataFrame, args: argparse.Namespace) -> None:
    """Cluster near-duplicate embeddings and flag the representative to keep from each cluster."""
    cluster_embeddings(embeddings, args.min_cosine).write.parquet(args.output)
