"""Small versions of the standard tables that cover edge cases. All rows are synthetic test data."""

import codecs
import json
import math
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at

STOP_WORDS = ["a", "and", "do", "don't", "for", "of", "s", "t", "the"]

_WORDS = {
    "Fasteners": "bolt bolts nut screw steel washer threaded",
    "Office": "paper ink-jet toner index label printing printed",
    'Seals, "wet"\r\nand dry ': "gasket seal sealing rubber o-ring null",
    "Café": "coffee beans cups true nan filter",
}
_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "the 123 !!!",
    "The, café ink-jet 10mm",
    "steel\u00a0bolt\x0bnut\fwasher\r\nscrew",
    "twice twice",
    "don't DON'T connected connecting connections (1,000 a.b.c.) it's--fine...",
    "болт ボルト \u212aelvin kelvin",
    "id item category index label null nan true",
    "bolt paper " * 2_000,
]


def write_edge_case_tables(output_dir):
    """Write an edge-case version of every standard table to a directory as Parquet."""
    rng = random.Random(7)
    tables = {
        "stop_words": _make_table("word", [(word,) for word in STOP_WORDS]),
        "labelled_items": _make_labelled_items(rng),
        "scoring_items": _make_scoring_items(rng),
        "documents": _documents(rng),
        "landed_files": _make_landed_files(),
        "matrix_files": _make_matrix_files(),
        "folder_listings": _make_folder_listings(rng),
        "job_runs": _make_job_runs(),
        "step_runs": _make_step_runs(),
        "run_metrics": _make_run_metrics(),
        **_make_regression_tables(rng),
    }
    for name, table in tables.items():
        row_order = list(range(len(table)))
        rng.shuffle(row_order)
        pq.write_table(table.take(row_order), output_dir / f"{name}.parquet")


def _make_table(column_names, rows):
    return pa.table(
        dict(zip(column_names.split(), map(list, zip(*rows, strict=True)), strict=True))
    )


def _make_description(rng, category):
    words = rng.choices(_WORDS[category].split(), k=rng.randint(1, 4))
    return " ".join(words + rng.sample(["of", "Box", "x2"], 1))


def _make_unique_words(count):
    return " ".join(f"q{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(count))


def _make_labelled_items(rng):
    start = at("2025-01-01T00:00:00")
    rows = []
    for i in range(120):
        category = rng.choice(list(_WORDS))
        rows.append(
            (
                _make_description(rng, category),
                category,
                start + timedelta(days=35 + 2 * i),
            )
        )
    rows += [
        (text, rng.choice(list(_WORDS)), at("2025-03-31T23:59:59.999999"))
        for text in _EDGE_CASE_TEXTS
    ]
    rows += [
        ("gasket onlyonce", "", at("2025-04-01T00:00:00")),
        ("solitary", "fasteners", at("2025-06-30T13:00:00")),
        ("bolt unlabelled unlabelled", None, at("2025-01-15T00:00:00")),
        (None, None, at("2024-12-31T23:00:00")),
    ]
    ids = [-(2**62), *range(len(rows) - 2), 2**62]
    rows_with_ids = [(item_id, *row) for item_id, row in zip(ids, rows, strict=True)]
    return _make_table("item_id item_description category_l4 added_at", rows_with_ids)


def _make_scoring_items(rng):
    transactions = [
        None,
        "",
        "UNKNOWN",
        "UNKNOWN",
        "007",
        "7",
        ' a,"b"\n',
        "t1",
        "t2",
        "t3",
    ]
    times = [
        None,
        at("2025-02-01T23:59:59"),
        at("2025-02-02T00:00:00"),
        at("1969-12-31T23:59:59.5"),
    ]
    texts = [
        _make_description(rng, rng.choice(list(_WORDS))) for _ in range(80)
    ] + _EDGE_CASE_TEXTS
    rows = [
        (rng.choice(["r1", "r1", "r2", "r3", "no/such=run", ""]), text)
        for text in texts
    ]
    rows += [
        ("alone", "steel"),
        ("silent", None),
        ("wordy", f"{_make_unique_words(40)} bolt bolt gasket paper"),
    ]
    return _make_table(
        "line_id run_id transaction_id item_description entered_at",
        [
            (n**3, run, rng.choice(transactions), text, rng.choice(times))
            for n, (run, text) in enumerate(rows, -5)
        ],
    )


def _documents(rng):
    rows = [
        (" ".join(_make_description(rng, lang) for _ in range(300)), lang)
        for lang in list(_WORDS) * 6
    ]
    rows += [(None, "Office"), ("123", "Office"), ("bolt", None), rows[0]]
    return _make_table(
        "doc_id text lang", [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )


def _make_landed_files():
    training_csv = 'Item_Description,Category_L4\r\n"steel, ""hex""\r\nbolt",Fasteners\r\n\r\ncafé cups cups,Café\r\n'
    scoring_csv = "Transaction ID,Item Description,Site\n007, steel bolt ,x\n,NULL,\ntoo,few\n008,,y\n\n009,steel,z"
    step = {
        "runId": "s1",
        "status": "Failed",
        "startTimeUtc": "2025-01-01T10:00:00.1234567Z",
        "endTimeUtc": "soon",
    }
    early = at("2025-01-01T00:00:00")
    late = at("2025-01-02T00:00:00")
    # Some files are intentionally corrupt.
    rows = [
        ("training/a/latin.csv", early, None, training_csv.encode("latin-1")),
        ("training/a/bom.csv", early, "utf8bom", training_csv.encode("utf-8-sig")),
        (
            "training/a/big endian.csv",
            early,
            "utf16",
            codecs.BOM_UTF16_BE + training_csv.encode("utf-16-be"),
        ),
        ("training/a/wide.csv", early, "utf32", training_csv.encode("utf-32")),
        (
            "training/a/euro.csv",
            early,
            "windows1252",
            b"Category L4,Item Description\nOffice,5\x80 paper\n",
        ),
        (
            "training/a/return.csv",
            early,
            "ascii",
            b'\nItem_Description,Category_L4\nnut\rbolt,"a\rb"\n""\n \n6" nut,\n',
        ),
        ("training/a/not_utf8.csv", early, "utf8", training_csv.encode("latin-1")),
        ("training/a/not_ascii.csv", early, "ascii", training_csv.encode("latin-1")),
        ("training/a/unlisted.csv", early, "oem850", training_csv.encode("latin-1")),
        ("training/a/no_label.csv", early, "utf8", b"Item_Description\nbolt\n"),
        ("training/a/empty.csv", early, "utf16", b""),
        (
            "training/a/header_only.csv",
            early,
            "latin1",
            b"Item_Description,Category_L4",
        ),
        (
            "training/a/long.csv",
            early,
            "utf8",
            b"Item_Description,Category_L4\n" + b"nut " * 50_000 + b",Fasteners",
        ),
        ("training/a/draft.csv.tmp", early, "utf8", training_csv.encode()),
        ("training/a/_SUCCESS", early, None, b""),
        ("scoring/a/kept.csv", late, "utf8", scoring_csv.encode()),
        (
            "scoring/a/kept.csv",
            early,
            "utf8",
            b"Transaction_ID,Item_Description\n1,older\n",
        ),
        ("scoring/a/shrunk.csv", early, "utf8", scoring_csv.encode()),
        (
            "scoring/a/shrunk.csv",
            early,
            "iso88591",
            b"Transaction_ID,Item_Description\n1,cups cups\n",
        ),
        ("scoring/a/broken.csv", early, "utf8", scoring_csv.encode()),
        ("scoring/a/broken.csv", late, "utf8", b"\xff"),
        ("steps/plain.json", early, None, b"{"),
        (
            "steps/plain.json",
            late,
            None,
            json.dumps({**step, "more": {"error": 1}}, indent=2).encode(),
        ),
        (
            "steps/error.json",
            early,
            None,
            json.dumps({**step, "error": {"error": {"message": 'é "x"\n'}}}).encode(),
        ),
        ("steps/silent.json", early, None, b' {"error": {}}\n'),
        ("steps/null.json", early, None, b'{"error": null}'),
        ("steps/cut.json", early, None, b'{"runId": "s2", "status": "Fini'),
        ("steps/two.json", early, None, b'{"runId": "s3"}\n{"runId": "s4"}'),
        ("steps/trailing.json", early, None, b'{"runId": "s3"}] x'),
        ("steps/list.json", early, None, b'[{"runId": "s5"}]'),
        ("steps/quotes.json", early, None, b"{'runId': 's6'}"),
        ("steps/latin.json", early, None, '{"runId": "é"}'.encode("latin-1")),
        ("steps/empty.json", early, None, b""),
    ]
    return _make_table(
        "file_id file_path modified_at file_encoding file_bytes",
        [(n, *row) for n, row in enumerate(rows)],
    )


def _make_folder_listings(rng):
    start = at("2025-01-01T00:00:00")
    hour = timedelta(hours=1)
    rows = [
        (
            folder,
            start + poll * hour,
            name,
            start - hour * (rng.random() < 0.2),
            rng.choice([1, 1, None]),
        )
        for folder, n_polls in (("drop", 12), ("Drop", 3), ("once", 1))
        for poll in range(n_polls)
        for name in ("a.csv", "A.csv", "b.csv", "")
        if rng.random() < 0.75
    ]
    return _make_table(
        "folder polled_at file_name modified_at size_bytes", rows + rows[::5]
    )


def _make_job_runs():
    return _make_table(
        "run_id workspace display_name process start_time_utc",
        [
            ("t1", "w1", ' a, "b" ', "Training", "2025-01-01T09:00:00Z"),
            ("t2", "w1", None, "Training", "2025-01-01T23:59:59.999999+00:00"),
            ("t3", "w1", "", "Training", "2025-02-30T00:00:00Z"),
            ("t4", "w2", "lower case", "training", "2025-03-01T00:00:00Z"),
            (
                "r1",
                "w1",
                "at the model's time",
                "Inference",
                "2025-01-01T10:30:00.000Z",
            ),
            ("r2", "w1", "just before it", None, "2025-01-01T10:29:59.9Z"),
            ("r3", "w1", "no start", "Inference", "pending"),
            ("r4", "w2", "no steps", "Inference", None),
        ],
    )


def _make_step_runs():
    def make_step(run_id, name, start, end, status="Finished", error=None):
        times = [
            f"2025-01-01T{time}" if time and time[0].isdigit() else time
            for time in (start, end)
        ]
        return f"{run_id}-{name}", run_id, *times, status, error

    def make_error(message):
        return {"error": {"code": "UserError", "message": message}}

    rows = [
        make_step("t1", "z", "10:00:00Z", "10:10:00Z"),
        make_step("t1", "y", "10:00:00.5Z", "10:30:00+00:00"),
        make_step("t1", "x", None, None, "NotStarted"),
        make_step("t2", "a", "10:00:00+00:00", "09:59:59.25Z"),
        make_step("t2", "b", "10:00:00.000Z", "10:30:00Z"),
        make_step("t2", "c", "11:00:00Z", None),
        make_step("t2", "d", "n/a", None, None),
        *(
            make_step(
                "t3", f"s{i}", f"12:{59 - i:02d}:00Z", "", "Failed", make_error("b")
            )
            for i in range(30)
        ),
        make_step("t4", "a", "10:00:00Z", "10:01:00Z", "Failed", {"error": None}),
        make_step("r1", "a", "11:00:00Z", "11:01:00Z", "Failed", make_error("a")),
        make_step(
            "r1",
            "b",
            "11:02:00Z",
            "11:03:00Z",
            "Failed",
            make_error(' "no" \\ model,\r\nat all\n'),
        ),
        make_step("r1", "c", "11:04:00Z", "11:05:00Z"),
        make_step("r2", "a", "11:00:00Z", "11:01:00Z", "Failed"),
        make_step("r2", "b", "11:02:00Z", "11:03:00Z", "Canceled", make_error(None)),
        make_step("r2", "c", "11:04:00Z", "11:05:00Z"),
        make_step("r3", "a", None, None, "Failed", make_error("No error")),
        make_step("r3", "b", None, None),
        make_step("orphan", "a", "10:00:00Z", "10:01:00Z"),
    ]
    return _make_table(
        "step_run_id run_id start_time_utc end_time_utc status error",
        rows + rows[:2] * 20,
    )


def _make_matrix_files():
    def to_parquet_bytes(**columns):
        sink = pa.BufferOutputStream()
        pq.write_table(pa.table(columns), sink)
        return sink.getvalue().to_pybytes()

    header = "paper,bolt,o.ring,null,Bolt,never,Category_L4\n"
    edge_cases = '\n2.0,,0,0,0,0,"Seals, wet"\n0,0,0,0,0,0,Office\n1,0,0,0,0,0,\n1,2\n-1,0,0,0,0,0,a\n0,n/a,0,0,0,0,a\n'
    parquet_bytes = to_parquet_bytes(
        nut=[1.0, None, 2.5, 1e12],
        bolt=[3, 0, 1, 0],
        label=["Fasteners", "", "a", None],
    )
    files = [
        ("training/empty.csv", b""),
        ("training/twice.csv", b"a,a,Category_L4\n1,1,x\n"),
        ("training/latin.csv", "ghost,Category_L4\n1,Café\n".encode("latin-1")),
        ("training/typed.parquet", parquet_bytes),
        (
            "training/usual.csv",
            (
                header + "3,0,0,1,0,0,Office\n0,2,0,0,1,0,Fasteners\n" * 12 + edge_cases
            ).encode(),
        ),
        (
            "training/swapped.csv",
            "bolt,café,paper,Category_L4\r\n1,0,0,Fasteners\r\n0,12,0,Café".encode(
                "utf-8-sig"
            ),
        ),
        ("training/header.csv", b"lonely,Category_L4\n"),
        ("training/cut.parquet", parquet_bytes[:-20]),
        ("training/usual.csv.tmp", b"junk,Category_L4\n1,x\n"),
        (
            "scoring/last.csv",
            b"bolt,paper,new,Transaction_ID\n1,0,0,007\n0,2,5,\n0,0,1,007\n1,0,x,008\n",
        ),
        (
            "scoring/first.parquet",
            to_parquet_bytes(Transaction_ID=["01", None], paper=[1, -1]),
        ),
        ("scoring/absent.csv", b"nut,bolt\n1,1\n"),
    ]
    return _make_table(
        "file_id file_path file_bytes",
        [(file_id, *file) for file_id, file in enumerate(files)],
    )


def _make_run_metrics():
    early = at("2025-01-01T00:00:00")
    late = at("2025-01-01T00:00:01")
    rows = [
        ("t1", "RF Accuracy", "80.0%", early),
        ("t1", "SVM Accuracy", "87.65%", early),
        ("t1", "NB Accuracy", "0.8765", early),
        ("t1", "XGB Accuracy", "99%", early),
        ("t1", "XGB Accuracy", "85%", late),
        ("t1", "Number of features", "2173", early),
        ("t2", "NB Accuracy", "70%", early),
        ("t2", "NB Accuracy", "71%", early),
        ("t2", "NB Accuracy", "nan%", late),
        ("t2", "rf accuracy", "99%", late),
        ("t3", "R2 Score", "-0.25", early),
        ("t3", "MAE", "3", early),
        ("t3", "Accuracy", "50%", early),
        *(
            ("orphan", "RF Accuracy", value, early)
            for value in (None, "", "87,5%", ".5", "1e3", "5\n", " 5")
        ),
    ]
    return _make_table("run_id metric_name metric_value logged_at", rows + rows[:3])


def _make_regression_tables(rng):
    def make_sample():
        features = [rng.uniform(-1, 1) * 10 ** (index % 4) for index in range(13)]
        features[7], features[10], features[12] = 7.0, 2 * features[5] + 1, math.nan
        return features, 3 * features[0] - features[5] + rng.gauss(0, 0.1)

    def corrupt(samples):
        for index, invalid_value in enumerate([None, math.nan, math.inf, -math.inf]):
            samples[index][0][index] = invalid_value
            samples[index + 4][0][7] = invalid_value
            samples[index + 8] = samples[index + 8][0], invalid_value
        return samples

    train = corrupt([make_sample() for _ in range(70)])
    test = corrupt([make_sample() for _ in range(30)])
    vectors = [features for features, _ in test] + [
        None,
        [],
        test[-1][0][:5],
        test[-1][0][:12],
        test[-1][0] + [1.0],
    ]
    return {
        "feature_rows": _make_table(
            "row_id " + " ".join(f"feat_{index}" for index in range(13)),
            [(n, *row[0]) for n, row in enumerate(train)],
        ),
        "target_rows": _make_table(
            "row_id label",
            [*((n, row[1]) for n, row in enumerate(train[:-2])), (999, 1.0)],
        ),
        "feature_vectors": _make_table(
            "vector_id feats", [(n**2, features) for n, features in enumerate(vectors)]
        ),
        "vector_labels": _make_table(
            "entry_id label",
            [(7 * n - 50, row[1]) for n, row in enumerate(test + test[:4])],
        ),
    }
