"""Verify that streaming results are unaffected by micro-batch boundaries, restarts and failures."""

import uuid
from dataclasses import dataclass, field
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tests.samples import make_history_df, make_messages_df, make_payload
from txnsieve.jobs.deployment import train_then_detect
from txnsieve.models.features import FeatureSpace
from txnsieve.models.kmeans import ClusterModel
from txnsieve.models.linear import LinearModel
from txnsieve.models.store import save_model
from txnsieve.plans import inputs, streams_sql
from txnsieve.schemas import OFFSET_FIELDS, QUARANTINE_SCHEMA, RESULT_SCHEMA
from txnsieve.sinks import bucketed
from txnsieve.sinks.catalog import CatalogTable
from txnsieve.sinks.jdbc import JdbcTable
from txnsieve.sinks.tables import FolderTable
from txnsieve.sources.topics import FolderTopic
from txnsieve.streaming import ingest, monitors
from txnsieve.streaming.detect import detect, flag_anomalies, log_cluster_scores

ONE_CENTRE_MODEL = ClusterModel(FeatureSpace({}), [[10.0]], threshold=5.0, model_id=1)


class StreamingEnv:
    """Test environment with an empty topic, a checkpoint location and a quarantine table in one directory."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        self.topic = FolderTopic(self.path("topic")).create(spark)
        self.checkpoint = self.path("checkpoint")
        self.quarantine = FolderTable(self.path("quarantine"), QUARANTINE_SCHEMA)

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def saved(self, model) -> str:
        save_model(self.spark, model, self.path("model"), overwrite=True)
        return self.path("model")

    def run_with_mishaps(self, job, tables_dir: str) -> None:
        """Publish the messages in two out-of-order halves and force a replay of the first batch on restart."""
        messages_df = inputs.read_messages(self.spark, tables_dir)
        in_first_half = F.xxhash64("msg_offset") > 0
        self.topic.deliver(messages_df.filter(in_first_half))
        job()
        for commit_file in Path(self.checkpoint, "commits").iterdir():
            commit_file.unlink()
        self.topic.deliver(messages_df.filter(~in_first_half))
        job()
        job()


@pytest.fixture
def site(spark, tmp_path):
    return StreamingEnv(spark, tmp_path)


@dataclass
class FailOnceTable:
    """Table wrapper that fails on the first append."""

    table: FolderTable
    failures: list = field(default_factory=list)

    def append(self, df, batch=None):
        if not self.failures:
            self.failures.append(batch)
            raise OSError("disk full")
        self.table.append(df, batch)


@pytest.mark.parametrize("in_database", [False, True])
def test_ingest_stores_or_quarantines_each_message_exactly_once(
    spark, site, awkward_tables, in_database
):
    jdbc_table = JdbcTable(
        f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true", "flagged"
    )
    results = jdbc_table if in_database else FolderTable(site.path("results"))
    site.run_with_mishaps(
        lambda: ingest.ingest_transactions(
            spark, site.topic, results, site.quarantine, site.checkpoint, drain=True
        ),
        awkward_tables,
    )
    assert_matches_sql(
        results.read(spark), streams_sql.STORABLE_RECORDS, awkward_tables
    )
    assert (
        results.read(spark).count() + site.quarantine.read(spark).count()
        == site.topic.snapshot(spark).count()
    )


def test_backlog_is_drained_in_bounded_batches(spark, site, awkward_tables):
    topic = FolderTopic(f"{awkward_tables}/topic_messages.parquet", max_batch_bytes=1)
    results = FolderTable(site.path("results"))
    query = ingest.ingest_transactions(
        spark, topic, results, site.quarantine, site.checkpoint, drain=True
    )
    assert len(query.recentProgress) == 3
    assert_matches_sql(
        results.read(spark), streams_sql.STORABLE_RECORDS, awkward_tables
    )


def test_routing_is_exactly_once_after_failure_between_sink_writes(spark, site):
    results = FolderTable(site.path("results"))
    archive = FolderTable(site.path("archive"), format="json")
    sinks = (results, FailOnceTable(archive), site.quarantine)
    site.topic.deliver(
        make_messages_df(
            spark, [make_payload(), '{"transaction": ""}', "broken", make_payload()]
        )
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        ingest.route_messages(spark, site.topic, *sinks, site.checkpoint, drain=True)
    ingest.route_messages(spark, site.topic, *sinks, site.checkpoint, drain=True)
    tables = (results, archive, site.quarantine)
    assert [
        sorted(row.msg_offset for row in table.read(spark).collect())
        for table in tables
    ] == [[0, 3], [1], [2]]


def test_redelivered_records_are_deduplicated(spark, site, awkward_tables):
    path = site.path("table")
    site.run_with_mishaps(
        lambda: ingest.deduplicate_records(
            spark, site.topic, path, site.checkpoint, drain=True
        ),
        awkward_tables,
    )
    assert_matches_sql(
        spark.read.parquet(path), streams_sql.DISTINCT_RECORDS, awkward_tables
    )


def test_deduplication_does_not_read_existing_output(spark, site):
    path, n_batches = site.path("table"), 8
    query = ingest.deduplicate_records(
        spark,
        site.topic,
        path,
        site.checkpoint,
        state_partitions=1,
        interval="0.2 second",
    )
    try:
        for batch_no in range(n_batches):
            site.topic.deliver(
                make_messages_df(
                    spark,
                    [make_payload(amount=0), make_payload(amount=batch_no)],
                    2 * batch_no,
                )
            )
            query.processAllAvailable()
            # Corrupt the output files so that any later batch that reads them fails.
            for output_file in Path(path).glob("*.parquet"):
                output_file.write_bytes(b"damaged")
    finally:
        query.stop()
    batches = [batch for batch in query.recentProgress if batch.numInputRows]
    assert [
        (batch.numInputRows, batch.stateOperators[0].numRowsUpdated)
        for batch in batches
    ] == [(2, 1)] * n_batches


@pytest.mark.parametrize("n_accounts", [200, 4000])
def test_bucket_pruning_bounds_rows_scanned_regardless_of_table_size(
    spark, monkeypatch, n_accounts
):
    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 100)
    lookup_table = bucketed.BucketedRows.write(spark.range(n_accounts), "id")
    for start_id in range(0, 200, 40):
        scanned_rows = (
            lookup_table.buckets_of(spark.range(start_id, start_id + 2))
            .select(F.input_file_name())
            .collect()
        )
        assert len(set(scanned_rows)) <= 2 and len(scanned_rows) <= 300
    assert sorted(
        row.id for row in lookup_table.matching(spark.range(-1, 2)).collect()
    ) == [0, 1]


def test_late_stale_correction_does_not_overwrite_newer_version(
    spark, site, awkward_tables
):
    path = site.path("table")
    site.run_with_mishaps(
        lambda: ingest.apply_corrections(
            spark, site.topic, path, site.quarantine, site.checkpoint, drain=True
        ),
        awkward_tables,
    )
    latest_df = (
        ingest.get_latest_transactions_table(path).read(spark).drop(*OFFSET_FIELDS)
    )
    assert_matches_sql(latest_df, streams_sql.LATEST_VERSIONS, awkward_tables)
    assert site.quarantine.read(spark).filter("reason = 'no_identity'").count() > 0


def test_account_profiles_do_not_double_count_on_replay(spark, site, awkward_tables):
    path = site.path("table")
    site.run_with_mishaps(
        lambda: monitors.profile_accounts(
            spark, site.topic, path, site.checkpoint, state_partitions=2, drain=True
        ),
        awkward_tables,
    )
    assert_matches_sql(
        monitors.get_account_profiles_table(path).read(spark),
        streams_sql.LIVE_PROFILES,
        awkward_tables,
    )


def test_hourly_rates_aggregate_late_records_by_event_time(spark, site, awkward_tables):
    model = inputs.load_current_kmeans(spark, awkward_tables).calibrated(
        inputs.read_scorable_history(spark, awkward_tables)
    )
    path = site.path("table")
    model_path = site.saved(model)
    site.run_with_mishaps(
        lambda: monitors.monitor_alert_rates(
            spark, site.topic, model_path, path, site.checkpoint, drain=True
        ),
        awkward_tables,
    )
    assert_matches_sql(
        monitors.get_hourly_rates_table(path).read(spark),
        streams_sql.HOURLY_ALERT_RATES,
        awkward_tables,
    )


def test_stream_does_not_update_known_locations(spark, site, awkward_tables):
    alerts = FolderTable(site.path("alerts"))
    history_df = inputs.read_history(spark, awkward_tables)
    site.run_with_mishaps(
        lambda: monitors.alert_new_locations(
            spark, site.topic, history_df, alerts, site.checkpoint, drain=True
        ),
        awkward_tables,
    )
    alerts_df = alerts.read(spark).select(
        *OFFSET_FIELDS, "txn_id", "account_id", "amount", "txn_location", "n_known"
    )
    assert_matches_sql(alerts_df, streams_sql.NEW_LOCATION_ALERTS, awkward_tables)


def test_ingest_from_latest_skips_backlog_and_resumes_from_checkpoint(spark, site):
    output_path = site.path("output")
    site.topic.deliver(make_messages_df(spark, ["old", "old"], first_offset=5))
    ingest.ingest_from_latest(
        spark, site.topic, output_path, site.checkpoint, drain=True
    )
    site.topic.deliver(
        make_messages_df(spark, ["next"], 7).union(
            make_messages_df(spark, ["new partition"], partition=1)
        )
    )
    ingest.ingest_from_latest(
        spark, site.topic, output_path, site.checkpoint, drain=True
    )
    assert sorted(
        row.value_str for row in spark.read.parquet(output_path).collect()
    ) == ["new partition", "next"]


def test_detector_starts_at_latest_offset_and_quarantines_unscorable_records(
    spark, site
):
    results = FolderTable(site.path("results"), RESULT_SCHEMA)
    batches = [
        [make_payload(amount=900)],
        [
            make_payload(amount=15),
            make_payload(amount=15.01),
            make_payload(amount=None),
        ],
    ]
    for offset, payloads in enumerate(batches):
        site.topic.deliver(make_messages_df(spark, payloads, offset))
        detect(
            spark,
            site.topic,
            site.saved(ONE_CENTRE_MODEL),
            site.quarantine,
            site.checkpoint,
            results=results,
            drain=True,
        )
    assert [str(row.amount) for row in results.read(spark).collect()] == ["15.01"]
    assert site.quarantine.read(spark).collect() == [
        (0, 3, make_payload(amount=None).encode(), "no_amount")
    ]


def test_residual_equal_to_threshold_is_flagged(spark):
    df = make_history_df(spark, [{"amount": amount} for amount in (50.1, 50.09, -49.9)])
    assert [
        row.is_flagged for row in flag_anomalies(df, LinearModel(0.1)).collect()
    ] == [True, False, True]
    with pytest.raises(ValueError, match="does not apply"):
        flag_anomalies(df, LinearModel(0.1), "distance")


def test_replacement_model_scores_only_new_messages(spark, site):
    scores_path = site.path("scores")
    for offset, model in enumerate(
        [ONE_CENTRE_MODEL, ClusterModel(FeatureSpace({}), [[14.0]], model_id=2)]
    ):
        site.topic.deliver(make_messages_df(spark, [make_payload()], offset))
        log_cluster_scores(
            spark,
            site.topic,
            site.saved(model),
            scores_path,
            site.checkpoint,
            drain=True,
        )
    assert sorted(spark.read.parquet(scores_path).collect()) == [
        (0, 0, 1, 0, 0.0),
        (0, 1, 2, 0, 4.0),
    ]


def test_train_then_detect_resumes_without_resetting_result_table(spark, site):
    results = CatalogTable(f"test_{uuid.uuid4().hex}", "flagged", site.path("database"))
    history_df = make_history_df(
        spark, [{"amount": float(amount)} for amount in range(30)]
    )
    for offset in (0, 2):
        site.topic.deliver(
            make_messages_df(
                spark,
                [make_payload(amount=14), make_payload(amount=1000 + offset)],
                offset,
            )
        )
        stored_df = train_then_detect(
            spark,
            history_df,
            site.topic,
            site.path("model"),
            results,
            site.quarantine,
            site.checkpoint,
        )
    assert sorted(row.amount for row in stored_df.collect()) == [1000, 1002]
