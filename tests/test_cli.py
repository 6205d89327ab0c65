"""End-to-end tests that run every job through the CLI in one small test environment."""

import json
import shlex
import uuid

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from tests.samples import HEADER
from txnsieve import cli


def test_every_command_runs(spark, tmp_path, capsys, small_tables):
    lines = [
        f"01-02-2024 10:00,TXN{n},ACC{n % 3},{n * n},M{n % 4},Purchase,L{n % 2}"
        for n in range(40)
    ]
    (tmp_path / "export.csv").write_text("\n".join([HEADER, *lines]))
    (tmp_path / "connections.json").write_text(json.dumps({"jdbc": {"create": "true"}}))
    jdbc_table, catalog = (
        f"jdbc:derby:memory:cli_{uuid.uuid4().hex}#flagged",
        f"catalog:cli_{uuid.uuid4().hex}",
    )
    history = f"{small_tables}/txn_history.parquet"
    used_args = set()

    def run(command: str) -> None:
        args = [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
        used_args.update(args)
        cli.main(["--connections", str(tmp_path / "connections.json"), *args], spark)

    def count_rows(name: str, format: str = "parquet") -> int:
        return spark.read.load(
            str(tmp_path / name), format, recursiveFileLookup=True
        ).count()

    run("load-csv ~/export.csv ~/loaded ~/bad-lines")
    run("publish ~/loaded ~/topic")
    output_by_command = {
        "clean ~/loaded ~/clean ~/dropped": "clean",
        "backfill ~/topic ~/raw": "raw",
        "merge ~/topic ~/merged ~/quarantine": "merged",
        "ingest-transactions ~/topic ~/ingested ~/quarantine ~/c1 --drain": "ingested",
        "ingest-distinct ~/topic ~/distinct ~/c2 --drain": "distinct",
        "ingest-corrections ~/topic ~/latest ~/quarantine ~/c3 --drain": "latest",
        "route ~/topic ~/routed ~/envelopes ~/quarantine ~/c4 --drain": "routed",
    }
    for command, name in output_by_command.items():
        run(command)
        assert count_rows(name) == 40, command

    run("follow ~/topic ~/followed ~/c5 --drain")
    run("tap ~/topic builtins:repr ~/c6 --drain")
    run("archive ~/topic ~/archive ~/c7 --drain")
    run("compact ~/archive ~/compact ~/damaged ~/c8")
    run(f"stage ~/topic {catalog}.staged ~/c9 --drain")
    run(f"flush {catalog}.staged ~/flushed")
    assert (count_rows("followed"), count_rows("compact"), count_rows("flushed")) == (
        0,
        40,
        40,
    )

    run("train-linear ~/export.csv ~/linear")
    run("train-kmeans ~/export.csv ~/kmeans")
    run(f"train-autoencoder {history} ~/autoencoder")
    run("--output ~/anomalies find-anomalies ~/export.csv")
    run(
        f"--output ~/chain train-then-detect ~/export.csv ~/topic ~/kmeans {catalog}.flagged ~/quarantine ~/c10"
    )
    run("monitor-rates ~/topic ~/kmeans ~/rates ~/c11 --drain")
    run("monitor-accounts ~/topic ~/profiles ~/c12 --drain")
    run("monitor-locations ~/topic ~/loaded ~/alerts ~/c13 --drain")
    run(f"--output ~/sweep query scoring.threshold_sweep {small_tables}")
    expected = {
        "anomalies": 2,
        "chain": 2,
        "rates": 1,
        "profiles": 3,
        "alerts": 0,
        "sweep": 4,
    }
    assert {name: count_rows(name) for name in expected} == expected

    jdbc_url, outcomes = (
        jdbc_table.partition("#")[0],
        f"{small_tables}/txn_outcomes.parquet",
    )
    assembler = VectorAssembler(inputCols=["amount"], outputCol="features")
    pipeline = Pipeline(stages=[assembler, KMeans(maxIter=1)]).fit(
        spark.read.parquet(str(tmp_path / "loaded"))
    )
    pipeline.save(str(tmp_path / "pipeline"))
    run("import-model ~/pipeline ~/loaded ~/imported")
    run(
        f"--output ~/ranking promote {history} {outcomes} ~/topic ~/best ~/top ~/quarantine ~/c15 ~/imported ~/kmeans"
    )
    run(f"train-classifier {history} {outcomes} 2024-03-01 ~/classifier")
    run(
        "score ~/topic ~/classifier ~/scores ~/quarantine ~/c16 --start earliest --drain"
    )
    run("replay-quarantine ~/quarantine ~/recovered")
    run("--output ~/listing list-archive ~/linear")
    run(f"provision ~/topic {jdbc_url} {catalog}.envelopes ~/c17")
    run(f"--output ~/columns discover {jdbc_url}")
    run(f"build-index {jdbc_url} {small_tables}/table_cards.parquet ~/index")
    run(
        f"--output ~/answers answer {small_tables}/analyst_questions.parquet ~/index ~/ingested"
    )
    run("--output ~/asked ask ~/ingested 'show all frauds'")
    expected = {
        "ranking": 2,
        "scores": 40,
        "recovered": 0,
        "listing": 2,
        "columns": 9,
        "index": 603,
        "asked": 40,
    }
    assert {name: count_rows(name) for name in expected} == expected and count_rows(
        "answers"
    )

    run(f"reset-table '{jdbc_table}'")
    run(
        f"detect ~/topic ~/linear '{jdbc_table}' ~/quarantine ~/c14 --threshold 0 --start earliest --drain"
    )
    capsys.readouterr()
    run(f"sql '{jdbc_table}' 'SELECT count(*) AS n FROM stored_txns'")
    assert "|40 |" in capsys.readouterr().out
    assert set(cli.COMMANDS) <= used_args


def test_command_is_required():
    with pytest.raises(SystemExit):
        cli.main([])


@pytest.mark.parametrize("line", ["reset-table folder", "flush folder raw"])
def test_unsupported_table_type_exits_with_usage_hint(spark, line):
    with pytest.raises(SystemExit, match="catalog:"):
        cli.main(line.split(), spark)
