"""Tests for reading CSV exports and JSON archives from disk. The malformed lines are synthetic."""

import gzip
from collections import Counter

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tests import brute_force as slow
from tests.samples import HEADER, make_history_df
from txnsieve.jobs import anomalies, training
from txnsieve.models.store import load_model
from txnsieve.schemas import ENVELOPE_SCHEMA
from txnsieve.session import session_setting
from txnsieve.sinks.tables import FolderTable
from txnsieve.sources import csv_files
from txnsieve.sources.csv_files import CsvExports
from txnsieve.sources.json_files import read_json_lines
from txnsieve.sources.text_files import (
    read_lines_in_byte_range,
    list_folder,
    read_whole_files,
)


def write_files(folder, files: dict[str, list[str]]) -> str:
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


@pytest.fixture
def exports(tmp_path):
    files = {
        "a b+%.csv": [
            "",
            HEADER,
            '01-02-2024 10:00,1,A,1e2,"x, ""y""", t\\,',
            "t,2,A,n/a,m,y,l",
            "t,3,A,5",
            HEADER,
        ],
        "wide.csv": ["a,b,c,d,e,f,g,", "t,4,A,-2.5,m,y,,7", " ", ",,,,,,"],
        "narrow.csv": ["a,b", "1,2,3,4,5,6,7"],
    }
    return write_files(tmp_path / "exports", files)


@pytest.fixture
def training_files(tmp_path):
    amounts = np.random.default_rng(4).lognormal(4, 1.5, 900).round(0)
    lines = [
        f"t,T{n},A,{amount},M{n % 7 // 2},Purchase,{'L' if n % 3 else ''}"
        for n, amount in enumerate(amounts)
    ]
    files = {"a.csv": [HEADER, *lines[:500]], "b.csv": [HEADER, *lines[500:], "t,,,"]}
    return write_files(tmp_path / "training", files)


def test_multi_split_read_drops_only_the_header(spark, training_files):
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 2000):
        records_df = CsvExports(spark, training_files).records()
        assert records_df.rdd.getNumPartitions() > 8
        assert Counter(row.status for row in records_df.collect()) == {
            "loaded": 900,
            "short": 1,
        }


@pytest.mark.parametrize("max_filtered_files", [csv_files.MAX_FILTERED_FILES, 1])
def test_rejected_files_yield_no_records_regardless_of_file_count(
    spark, tmp_path, monkeypatch, max_filtered_files
):
    monkeypatch.setattr(csv_files, "MAX_FILTERED_FILES", max_filtered_files)
    narrow_files = dict.fromkeys(
        ["a b+%41é.csv", "x[1]#.csv"], ["a,b", "1,2,3,4,5,6,7"]
    )
    folder = write_files(
        tmp_path / "odd names", {**narrow_files, "kept.csv": [HEADER, "1,2,3,4,5,6,7"]}
    )
    assert [row.file_name for row in CsvExports(spark, folder).records().collect()] == [
        "kept.csv"
    ]


def test_csv_source_handles_wide_lines_tab_only_lines_and_hidden_files(spark, tmp_path):
    files = {
        "lines.csv": [
            HEADER,
            "t,wide,A,1" + ",x" * 25_000,
            f't,"quoted",A,2,"{"y" * 50_000}"' + ',""' * 25_000,
            "\t",
        ],
        "tab header.csv": ["\t", HEADER, "t,rejected,A,3,m,y,l"],
        "_x.csv": ["\ufeff", HEADER, "t,hidden,A,4,m,y,l\r"],
        "_SUCCESS": [HEADER, "t,bookkeeping,A,5,m,y,l"],
    }
    folder = write_files(tmp_path / "exports", files)
    (tmp_path / "exports" / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\nt,packed,A,6,m,y,l".encode())
    )
    source = CsvExports(spark, folder)
    statuses = Counter(
        map(tuple, source.records().select("txn_id", "status").collect())
    )
    loaded = [(name, "loaded") for name in ("wide", "quoted", "hidden", "packed")]
    assert statuses == Counter([(None, "short"), *loaded])
    assert [row.file_name for row in source.rejected_files().collect()] == [
        "tab header.csv"
    ]


def test_hidden_csv_is_read_in_splits_like_visible_csv(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "SPLIT_BYTES", 500)
    lines = [HEADER, *(f"t,T{n},A,{n},Café,y,l" for n in range(400)), HEADER]
    folder = write_files(
        tmp_path / "exports", {"_x.csv": lines, "x.csv": lines, "_empty.csv": []}
    )
    records = (
        CsvExports(spark, folder)
        .records()
        .selectExpr("spark_partition_id() AS task", "*")
        .collect()
    )
    hidden, visible = (
        [row for row in records if row.file_name == name]
        for name in ("_x.csv", "x.csv")
    )
    assert len(hidden) == 401 and Counter(row[2:] for row in hidden) == Counter(
        row[2:] for row in visible
    )
    assert len({row.task for row in hidden}) >= min(
        spark.sparkContext.defaultParallelism, 4
    )


def test_each_line_is_read_exactly_once_for_any_split_size(tmp_path):
    data = "\ufeffa\r\n\r\né\x85日\rb\n\n\ufeffc\r\rlast".encode()
    path = tmp_path / "lines"
    path.write_bytes(data)
    for size in range(1, len(data) + 1):
        splits = (
            read_lines_in_byte_range(path.as_uri(), start, start + size)
            for start in range(0, len(data), size)
        )
        assert [line for split in splits for line in split] == [
            "a",
            "",
            "é\x85日",
            "b",
            "",
            "\ufeffc",
            "",
            "last",
        ]


def test_header_lookup_does_not_read_the_whole_file(spark, tmp_path):
    # The gzip file is truncated, so reading to the end would raise an error.
    lines = "".join(f"t,T{n},A,{n * n},m,y,l\n" for n in range(200_000))
    (tmp_path / "cut.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{lines}".encode(), 1)[:-1000]
    )
    assert [
        row.header for row in CsvExports(spark, str(tmp_path)).headers.collect()
    ] == [HEADER]


def test_training_reports_all_rejected_files(spark, tmp_path, caplog):
    narrow_files = {f"narrow-{index}.csv": ["a,b"] for index in range(101)}
    folder = write_files(
        tmp_path / "exports", {**narrow_files, "kept.csv": [HEADER, "1,2,3,4,5,6,7"]}
    )
    report = FolderTable(str(tmp_path / "rejected"))
    training.train_linear(
        spark, CsvExports(spark, folder, report), str(tmp_path / "model")
    )
    assert {row.file_name for row in report.read(spark).collect()} == set(narrow_files)
    CsvExports(spark, folder).records()
    assert all(name in caplog.text for name in narrow_files)


def test_status_is_unaffected_by_column_pruning(spark, exports):
    counts_df = CsvExports(spark, exports).records().groupBy("status").count()
    assert dict(counts_df.collect()) == {"loaded": 3, "bad_amount": 2, "short": 1}


def test_column_types_are_inferred_per_file(spark, exports):
    inferred_df = CsvExports(spark, exports).infer_columns()
    columns = {
        (row.file_name, row.position_no): row[2:] for row in inferred_df.collect()
    }
    assert len(columns) == 7 + 8 + 2
    assert columns["a b+%.csv", 4] == ("Amount", "amount", 4, "string")
    assert columns["wide.csv", 4] == ("d", "amount", 1, "double")
    assert columns["wide.csv", 7] == ("g", "txn_location", 0, "string")
    assert columns["wide.csv", 8] == (None, None, 1, "bigint")
    assert columns["narrow.csv", 2] == ("b", None, 1, "bigint")


def test_self_regression_is_exact_and_rejects_existing_path(spark, exports, tmp_path):
    path = str(tmp_path / "model")
    assert training.train_linear(spark, exports, path).first() == pytest.approx(
        (6, 3, 1, 1.0, 0.0, 0.0)
    )
    assert load_model(spark, path).slopes == pytest.approx({"amount": 1.0})
    with pytest.raises(FileExistsError):
        training.train_linear(spark, exports, path)


def test_constant_amounts_yield_null_slope(spark, tmp_path):
    training_df = (
        make_history_df(spark, [{}, {}, {"amount": None}])
        .drop("row_no")
        .toDF(*"abcdefg")
    )
    assert training.train_linear(
        spark, training_df, str(tmp_path / "model")
    ).first() == (3, 2, 2, None, None, None)


def test_clustering_report_matches_saved_model(spark, training_files, tmp_path):
    path = str(tmp_path / "model")
    training.train_kmeans(spark, training_files, path, k=2)
    report = training.train_kmeans(spark, training_files, path).toPandas()
    records = (
        CsvExports(spark, training_files).records().dropna(subset="amount").toPandas()
    )
    points = slow.feature_vectors(records)
    centres = np.array(load_model(spark, path).centres)
    sq_distances = slow.squared_distances(points, centres)
    clusters = sq_distances.argmin(axis=1)
    assert list(report.slot_label[:7]) == [
        None,
        "M0",
        "M1",
        "M2",
        "M3",
        "Purchase",
        "L",
    ]
    assert_array_equal(report.coordinate, centres.ravel())
    assert_array_equal(
        report.groupby("cluster_no").cluster_rows.first(), np.bincount(clusters)
    )
    assert_allclose(
        report.silhouette,
        slow.silhouette_scores(slow.squared_distances(points, points), clusters).mean(),
    )
    assert (
        len(centres) == 3
        and slow.within_cluster_sum_of_squares(points, clusters)
        > 0.98 * sq_distances.min(axis=1).sum()
    )


def test_autoencoder_anomalies_are_the_reconstructions_farthest_from_their_centre(
    spark, training_files
):
    scored = anomalies.autoencoder_anomalies(spark, training_files).toPandas()
    values = scored.reconstruction.to_numpy()
    assert len(scored) == 900 and values.min() >= 0 and scored.centre.nunique() == 2
    assert_allclose(scored.z, slow.z_scores(scored.amount))
    assert ((scored.z - values) ** 2).mean() < (
        scored.z.clip(upper=0) ** 2
    ).mean() + 0.1
    assert_allclose(
        scored.centre, scored.groupby("centre").reconstruction.transform("mean")
    )
    assert_allclose(
        scored.distance,
        np.abs(np.subtract.outer(values, scored.centre.unique())).min(axis=1),
    )
    assert_array_equal(
        scored.is_anomaly, scored.distance > np.percentile(scored.distance, 95)
    )
    assert_allclose(
        scored.silhouette,
        slow.silhouette_scores(
            np.abs(values[:, None] - values), scored.centre.values
        ).mean(),
    )


@pytest.fixture
def archive(tmp_path):
    files = {
        "one.json": ['{"transaction":"é"}', "", '{"transaction":"cut', '{"n":2}'],
        ".hidden": ['{"transaction":"hidden"}'],
        "_metadata": ['{"transaction":"hidden"}'],
    }
    return write_files(tmp_path / "archive", files)


def test_malformed_json_line_does_not_affect_other_lines(spark, archive):
    lines = [
        row[1:] for row in read_json_lines(spark, archive, ENVELOPE_SCHEMA).collect()
    ]
    assert lines == [("é", None), (None, '{"transaction":"cut'), (None, None)]


def test_schema_is_inferred_when_not_provided(spark, archive):
    lines_df = read_json_lines(spark, archive)
    assert lines_df.dtypes[1:3] == [("n", "bigint"), ("transaction", "string")]
    assert [row.n for row in lines_df.collect()] == [None, None, 2]


def test_read_whole_files_returns_size_line_count_and_content(spark, archive, tmp_path):
    (tmp_path / "archive" / "unfinished").write_text("a\nb")
    text = (tmp_path / "archive" / "one.json").read_text(encoding="utf-8")
    (tmp_path / "archive" / "empty").touch()
    expected = [
        ("empty", 0, 0, ""),
        ("one.json", len(text.encode()), 4, text),
        ("unfinished", 3, 2, "a\nb"),
    ]
    assert sorted(read_whole_files(spark, archive).collect()) == expected


def test_list_folder_includes_hidden_files_empty_files_and_subfolders(spark, tmp_path):
    folder = write_files(
        tmp_path / "a folder", {"a:b é": ["é"], ".a.crc": ["x"], "empty": []}
    )
    write_files(tmp_path / "a folder" / "_sub", {"inner": ["x"]})
    assert sorted(row[:4] for row in list_folder(spark, folder).collect()) == [
        (".a.crc", False, True, 2),
        ("_sub", True, True, None),
        ("a:b é", False, False, 3),
        ("empty", False, False, 0),
    ]
