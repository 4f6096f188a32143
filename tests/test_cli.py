"""End-to-end CLI tests, from CSV input to predictions."""

import pyarrow.parquet as pq
import pytest

from spendsort.cli import main
from spendsort.operators.documents import TextProfile
from spendsort.plans.ingestion import read_registered_table, audit_records
from spendsort.plans.preparation import SCORING_MATRIX
from spendsort.plans.scoring import PredictionLog
from spendsort.plans.training import MODEL
from spendsort.streaming import folders
from spendsort.streaming.scoring import line_history
from tests.support import assert_same_rows, load

TRAINING_CSV = (
    "Item Description,Category L4\n"
    + "Steel bolts,Fasteners\nThe coffee cups,Café\n" * 10
)
SCORING_CSV = "Transaction_ID,Item_Description\n007,bolt\n008,cup\n"


def test_train_then_predict_only_when_the_input_changes(
    spark, workspace, tmp_path, capsys
):
    (tmp_path / "labelled.csv").write_text(TRAINING_CSV, encoding="latin-1")
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "lines.csv").write_text(SCORING_CSV)
    run_args = [
        "run",
        "--output",
        workspace.root,
        "--model-name",
        "items",
        "--batch-min-count",
        "1",
    ]
    predict_args = [
        *run_args,
        "--process",
        "Inference",
        "--input",
        str(tmp_path / "inbox"),
    ]
    train_args = [
        *run_args,
        "--process",
        "Training",
        "--input",
        str(tmp_path / "labelled.csv"),
    ]

    assert main([*predict_args, "--if-changed"], spark) == 1
    assert main([*train_args, "--profile", "stemmed", "--algorithms", "NB"], spark) == 0
    assert main([*predict_args, "--if-changed"], spark) == 0
    read_latest = PredictionLog(workspace).latest
    assert_same_rows(
        read_latest().select("transaction_id", "category_l4"),
        [("007", "Fasteners"), ("008", "Café")],
    )

    assert "has changed" not in capsys.readouterr().out
    assert main([*predict_args, "--if-changed"], spark) == 0
    assert "has changed" in capsys.readouterr().out
    (tmp_path / "inbox" / "lines.csv").write_text(SCORING_CSV + "009,steel\n")
    assert main([*predict_args, "--if-changed"], spark) == 0
    assert read_latest().count() == 3


def test_register(spark, workspace, tmp_path):
    (tmp_path / "drop" / "training").mkdir(parents=True)
    (tmp_path / "drop" / "training" / "a.csv").write_text(
        TRAINING_CSV, encoding="utf-16"
    )
    path_args = [
        "--input",
        str(tmp_path / "drop"),
        "--output",
        workspace.root,
        "--folder",
        "training/",
    ]
    assert (
        main(
            [
                "register",
                *path_args,
                "--name",
                "items",
                "--kind",
                "Tabular",
                "--encoding",
                "utf16",
            ],
            spark,
        )
        == 0
    )
    assert (
        workspace.datasets.version("items").read().where("category_l4 = 'Café'").count()
        == 10
    )


def test_register_csv_with_arbitrary_schema(spark, workspace, tmp_path):
    for text in ("a\n1\n", "id,ID,part,a.`b,\n007,1,1,x,\n8,-2,2.5,,\nshort\n"):
        (tmp_path / "any.csv").write_text(text)
        path_args = ["--input", str(tmp_path / "any.csv"), "--output", workspace.root]
        assert (
            main(["register", *path_args, "--name", "any", "--kind", "Tabular"], spark)
            == 0
        )
    df = read_registered_table(workspace.datasets.version("any"))
    assert df.dtypes == [
        ("id", "string"),
        ("ID", "bigint"),
        ("part", "double"),
        ("a.`b", "string"),
        ("", "string"),
    ]
    assert df.collect() == [("007", 1, 1.0, "x", None), ("8", -2, 2.5, None, None)]
    assert workspace.datasets.version("any").read("rejects").first().fields == ["short"]
    assert read_registered_table(workspace.datasets.version("any", 1)).collect() == [
        (1,)
    ]


def test_watch_processes_added_and_rewritten_files(
    spark, workspace, tmp_path, monkeypatch
):
    def write_and_poll(name=None, text=""):
        if name:
            (tmp_path / "drop" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "drop" / name).write_text(text, encoding="latin-1")
        main(
            [
                "watch",
                "--input",
                str(tmp_path / "drop"),
                "--output",
                workspace.root,
                "--polls",
                "1",
            ],
            spark,
        )
        predictions_df = folders.WatchedFolder(
            workspace, TextProfile.of("whitespace", [])
        ).predictions()
        return sorted(
            predictions_df.select(
                "transaction_id", "category_l4", "scored_poll"
            ).collect()
        )

    header = "Transaction ID,Item Description\n"
    assert (
        write_and_poll("scoring/a.csv", header + "1,bolts bolts\n2,steel steel\n") == []
    )
    assert write_and_poll("training/t.csv", TRAINING_CSV) == [
        ("1", "Fasteners", 2),
        ("2", "Fasteners", 2),
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(folders, "predict_batches", lambda *_, **__: 1 / 0)
        write_and_poll("scoring/a.csv", header + "1,cups cups\n")
    assert write_and_poll() == [("1", "Café", 3)]
    assert write_and_poll("scoring/b.csv", header + "3,steel steel\n") == [
        ("1", "Café", 3),
        ("3", "Fasteners", 4),
    ]
    assert write_and_poll("scoring/c.csv.tmp", header + "4,half") == [
        ("1", "Café", 3),
        ("3", "Fasteners", 4),
    ]
    (tmp_path / "drop" / "scoring" / "a.csv").write_text("")
    assert write_and_poll("scoring/_b.csv", header + "5,cups cups\n") == [
        ("3", "Fasteners", 4),
        ("5", "Café", 6),
    ]
    write_and_poll()
    assert workspace.models.version(MODEL).number == 1

    watched_folder = folders.WatchedFolder(workspace, TextProfile.of("whitespace", []))
    assert sorted(watched_folder.changes().drop("size_bytes").collect()) == [
        (1, "scoring/a.csv", "added", "ok", 0),
        (2, "training/t.csv", "added", "ok", 0),
        (3, "scoring/a.csv", "rewritten", "ok", 1),
        (4, "scoring/b.csv", "added", "ok", 1),
        (5, "scoring/c.csv.tmp", "added", "ignored", 0),
        (6, "scoring/_b.csv", "added", "ok", 1),
        (6, "scoring/a.csv", "rewritten", "missing_column", 0),
    ]
    rejects_df = workspace.outputs.version(watched_folder.predictions_name).read(
        "rejects"
    )
    assert rejects_df.select("file_path", "problem").collect() == [
        ("scoring/a.csv", "missing_column")
    ]


def test_ingest_numbers_records_and_preserves_raw_values(spark, workspace, tmp_path):
    ingest_args = [
        "ingest",
        "--input",
        str(tmp_path / "lines"),
        "--output",
        workspace.root,
        "--name",
        "lines",
    ]
    (tmp_path / "lines").write_bytes(
        'id,text\r\n1.50,"é\r\n2,NULL"\r\n\r\n3,a,b\r\n4,\r\n'.encode()
    )
    assert main([*ingest_args, "--encoding", "utf8"], spark) == 0
    with pytest.raises(ValueError, match="undecodable"):
        main([*ingest_args, "--encoding", "ascii"], spark)
    assert sorted(
        audit_records(workspace.datasets.version("lines")).drop("file_path").collect()
    ) == [
        (1, None, ("1.50", "é\r\n2,NULL")),
        (2, "wrong_field_count", None),
        (3, None, ("4", None)),
    ]


def test_align(spark, workspace, tmp_path):
    (tmp_path / "train.csv").write_text("cup,nut,bolt,Category_L4\n")
    (tmp_path / "lines.txt").write_text(SCORING_CSV)
    align_args = [
        "align",
        "--input",
        str(tmp_path / "lines.txt"),
        "--output",
        workspace.root,
        "--batch-min-count",
        "1",
    ]
    assert main([*align_args, "--train-input", str(tmp_path / "train.csv")], spark) == 0
    aligned = workspace.datasets.version(SCORING_MATRIX)
    assert_same_rows(
        aligned.read("matrix").select("transaction_id", "term_ids"),
        [("007", [2]), ("008", [0])],
    )
    assert aligned.read("drift").select("n_missing", "n_extra").collect() == [(1, 0)]
    with pytest.raises(FileNotFoundError, match="header"):
        main([*align_args, "--train-input", str(tmp_path / "lines.txt")], spark)


def test_stream(spark, workspace, odd_dir):
    for process, table in (
        ("Training", "labelled_items"),
        ("Inference", "scoring_items"),
    ):
        path_args = [
            "--input",
            f"{odd_dir}/{table}.parquet",
            "--output",
            workspace.root,
        ]
        assert (
            main(
                ["stream", *path_args, "--process", process, "--algorithms", "NB"],
                spark,
            )
            == 0
        )
    assert line_history(workspace).count() == len(load(odd_dir, "scoring_items"))


def test_regress(spark, workspace, odd_dir):
    table_args = [
        "--input",
        f"{odd_dir}/feature_rows.parquet",
        "--target",
        f"{odd_dir}/target_rows.parquet",
    ]
    assert main(["regress", *table_args, "--output", workspace.root], spark) == 0
    assert workspace.models.version("regression").number == 1


def test_query(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "row_index",
                "--data",
                odd_dir,
                "--output",
                str(tmp_path / "result"),
            ],
            spark,
        )
        == 0
    )
    assert pq.read_table(tmp_path / "result").num_rows == len(
        load(odd_dir, "scoring_items")
    )
