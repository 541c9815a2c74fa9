import random
from collections.abc import Callable

import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from bagwarden.llm import cli
from bagwarden.llm.queries import BYTE_PAIR_TOKENIZER, PIECE_TOKENIZER
from bagwarden.llm.token_ids import resolve_tokenizer_path
from bagwarden.llm.training_order import iterate_sequences
from tests.llm.corpus import collect_multiset, create_documents_df, generate_text


@pytest.fixture
def run(spark, tmp_path, monkeypatch) -> Callable[..., str]:
    """Provide a helper that runs a CLI command on a table in ``tmp_path`` and returns its output directory.

    The output directory is named after the command.
    """
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command: str, table: str, *options: str) -> str:
        cli.main(
            [
                command,
                "--input",
                f"{tmp_path}/{table}",
                "--output",
                f"{tmp_path}/{command}",
                *options,
            ]
        )
        return f"{tmp_path}/{command}"

    return run_command


def test_chained_commands_turn_documents_into_token_shards(spark, tmp_path, run):
    rng = random.Random(0)
    clean_rows = [
        (i, generate_text(rng, 100), "a" if i < 40 else None) for i in range(120)
    ]
    # Synthetic texts, deliberately corrupted.
    corrupted_rows = [
        (1000 + i, generate_text(rng, 100).replace(" ", "### "), "a") for i in range(40)
    ]
    labels = [(row[0], 1) for row in clean_rows[::2]] + [
        (row[0], 0) for row in corrupted_rows[::2]
    ]
    create_documents_df(
        spark, [*clean_rows, *corrupted_rows, (2000, *clean_rows[0][1:])]
    ).write.parquet(f"{tmp_path}/raw")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels"
    )
    tokenizer_path = resolve_tokenizer_path(BYTE_PAIR_TOKENIZER)

    run("filter", "raw", "--labels", f"{tmp_path}/labels")
    run("deduplicate", "filter")
    run("mix", "deduplicate", "--weights", "a=2", "--other-weight", "0")
    shards_dir = run("pack", "mix", "--tokenizer", tokenizer_path, "--key", "first")

    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [row[1] for row in clean_rows[:40]], add_special_tokens=False
    )
    written_tokens = [
        token
        for ids in iterate_sequences(f"file:{shards_dir}")
        for token in ids.tolist()
    ]
    assert sorted(written_tokens) == sorted(
        3 * [token for encoding in encodings for token in [*encoding.ids, 0]]
    )


def test_annotation_and_sharding_preserve_rows_and_do_not_overwrite_output(
    spark, tmp_path, run
):
    raw_df = create_documents_df(spark, [(1, "one two", "a"), (2, None, None)])
    raw_df.write.parquet(f"{tmp_path}/raw")
    run("fingerprint", "raw")
    run("scan-licenses", "fingerprint")
    run(
        "count-tokens",
        "scan-licenses",
        "--model",
        resolve_tokenizer_path(PIECE_TOKENIZER),
    )
    sharded_df = spark.read.parquet(run("shard", "count-tokens") + "/documents")
    assert sharded_df.columns == [
        *raw_df.columns,
        "fingerprint",
        "licenses",
        "n_tokens",
        "shard",
    ]
    assert collect_multiset(sharded_df, *raw_df.columns) == collect_multiset(raw_df)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("fingerprint", "raw")


def test_link_embeddings_respects_min_cosine(spark, tmp_path, run):
    vectors = [(1, [1.0, 0.0]), (2, [1.0, 0.5]), (3, [0.0, -1.0])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/vectors"
    )
    clusters = spark.read.parquet(
        run("link-embeddings", "vectors", "--min-cosine", "0.8")
    )
    assert sorted(clusters.select("vec_id", "component_id").collect()) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]
