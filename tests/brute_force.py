"""Brute-force reference implementations used to verify Spark jobs whose logic can't be expressed in SQL."""

import math
import re
from collections import Counter, defaultdict

import numpy as np

from spendsort.functions.stemming import porter_stem
from tests.support import load

_CODECS = {
    None: "latin-1",
    "iso88591": "latin-1",
    "latin1": "latin-1",
    "ascii": "ascii",
    "utf8": "utf-8-sig",
    "utf8bom": "utf-8-sig",
    "utf16": "utf-16",
    "utf32": "utf-32",
    "windows1252": "cp1252",
}
_COLUMNS = {
    "training": ["Item_Description", "Category_L4"],
    "scoring": ["Transaction_ID", "Item_Description"],
}


def tokenize_words(text):
    """Tokenize lowercased text by scanning each whitespace-delimited chunk from left to right."""
    tokens = []
    for chunk in (text or "").lower().split():
        word, pos = "", 0
        while pos < len(chunk):
            sep_length = _separator_length(chunk[pos:])
            if sep_length:
                tokens += [*_split_suffixes(word), chunk[pos : pos + sep_length]]
            word = "" if sep_length else word + chunk[pos]
            pos += sep_length or 1
        tokens += _split_suffixes(word)
    return tokens


def _separator_length(text):
    if text.startswith("--"):
        return 2
    if text.startswith(".."):
        return len(text) - len(text.lstrip("."))
    if text[0] in ",:":
        return int(text[1:2] not in list("0123456789"))
    return int(text[0] in ';@#$%&?!*"“”‘’()[]{}<>')


def _split_suffixes(word):
    suffix_tokens = []
    for suffixes in ((".",), ("n't", "'s", "'m", "'d", "'ll", "'re", "'ve", "'")):
        for suffix in suffixes:
            if word.endswith(suffix) and word != suffix:
                word = word.removesuffix(suffix)
                suffix_tokens = [suffix, *suffix_tokens]
                break
    return [word, *suffix_tokens] if word else []


class TextCleaner:
    """Extracts terms, words and stems using the stop words in a data directory."""

    def __init__(self, data_dir):
        self.stop_words = {row["word"] for row in load(data_dir, "stop_words")}

    def terms(self, text):
        return self._clean(re.split("[ \t\n\v\f\r]", (text or "").lower()))

    def words(self, text):
        return self._clean(tokenize_words(text))

    def stems(self, text):
        return [porter_stem(word) for word in self.words(text)]

    def _clean(self, tokens):
        cleaned = (
            re.sub("[^a-z]", "", token)
            for token in tokens
            if token not in self.stop_words
        )
        return [term for term in cleaned if term]


def frequent(documents, by_document=False):
    """Map terms with a count of at least two (document frequency if ``by_document``) to their alphabetical index."""
    counts = Counter(
        term for terms in documents for term in (set(terms) if by_document else terms)
    )
    return {
        term: index
        for index, term in enumerate(
            sorted(term for term in counts if counts[term] >= 2)
        )
    }


def prune_batches(batches, documents, by_document=False):
    """Filter each document to the terms that are frequent in its batch."""
    docs_by_batch = defaultdict(list)
    for batch, terms in zip(batches, documents, strict=True):
        docs_by_batch[batch].append(terms)
    vocabularies = {
        batch: frequent(batch_docs, by_document)
        for batch, batch_docs in docs_by_batch.items()
    }
    return [
        [term for term in terms if term in vocabularies[batch]]
        for batch, terms in zip(batches, documents, strict=True)
    ]


class NaiveBayes:
    """Reference classifier fitted on (terms, label) pairs. Unlabelled examples contribute only to the vocabulary."""

    def __init__(self, examples):
        self.vocabulary = frequent(terms for terms, _ in examples)
        self.sizes = Counter()
        self.counts = defaultdict(Counter)
        for terms, label in examples:
            if terms and label is not None:
                self.sizes[label] += 1
                self.counts[label].update(
                    term for term in terms if term in self.vocabulary
                )
        self.totals = {
            label: self.counts[label].total() + len(self.vocabulary) * 1e-10
            for label in self.sizes
        }

    def predict(self, terms):
        """Return (probability, label) for the most likely label."""
        known_terms = [term for term in terms if term in self.vocabulary]
        scores = {
            label: math.log(class_size)
            + math.fsum(
                math.log((self.counts[label][term] + 1e-10) / self.totals[label])
                for term in known_terms
            )
            for label, class_size in sorted(self.sizes.items())
        }
        best_label = max(scores, key=scores.get)
        return (
            1 / sum(math.exp(score - scores[best_label]) for score in scores.values()),
            best_label,
        )


def train_item_model(data_dir):
    cleaner = TextCleaner(data_dir)
    items = load(data_dir, "labelled_items")
    return NaiveBayes(
        [
            (cleaner.terms(item["item_description"]), item["category_l4"])
            for item in items
        ]
    )


def get_current_files(data_dir):
    writes = sorted(
        load(data_dir, "landed_files"),
        key=lambda file: (file["modified_at"], file["file_id"]),
    )
    return list({file["file_path"]: file for file in writes}.values())


def is_input_csv(file, input_type):
    return file["file_path"].startswith(f"{input_type}/") and file[
        "file_path"
    ].endswith(".csv")


def decode_csv_file(file):
    """Return the file's decoding status and its rows as lists of fields."""
    if file["file_encoding"] not in _CODECS:
        return "unknown_encoding", []
    try:
        return "ok", _split_csv(
            file["file_bytes"].decode(_CODECS[file["file_encoding"]])
        )
    except UnicodeDecodeError:
        return "undecodable", []


def read_csv_file(file, input_type):
    """Return the file's status and each record's required values, with None for malformed records."""
    status, parsed_rows = decode_csv_file(file)
    if status != "ok":
        return status, []
    header, *rows = parsed_rows or [[]]
    header = [name.replace(" ", "_") for name in header]
    if any(name not in header for name in _COLUMNS[input_type]):
        return "missing_column", []
    positions = [header.index(name) for name in _COLUMNS[input_type]]
    return "ok", [
        [row[pos] or None for pos in positions] if len(row) == len(header) else None
        for row in rows
    ]


def _split_csv(text):
    rows, row = [], []
    for field, delimiter in re.findall(
        r'("(?:[^"]|"")*"|[^,\n]*?)(,|\r?\n)', text + "\n"
    ):
        if row or field or delimiter == ",":
            row.append(
                field[1:-1].replace('""', '"') if field.startswith('"') else field
            )
            if delimiter != ",":
                rows.append(row)
                row = []
    return rows


def read_ingested_records(data_dir, input_type):
    """Return the valid records of the current files as (file, record number, values) tuples."""
    return [
        (file, record_no, values)
        for file in get_current_files(data_dir)
        if is_input_csv(file, input_type)
        for record_no, values in enumerate(read_csv_file(file, input_type)[1], start=1)
        if values
    ]


def file_predictions(data_dir):
    """Score each current transaction record independently, using a model trained on the labelled items."""
    cleaner = TextCleaner(data_dir)
    model = train_item_model(data_dir)
    return [
        (
            file["file_path"],
            record_no,
            file["file_id"],
            transaction_id,
            *model.predict(cleaner.terms(text)),
        )
        for file, record_no, (transaction_id, text) in read_ingested_records(
            data_dir, "scoring"
        )
    ]


class ReferenceRegression:
    """NumPy reference implementation of min-max scaling and least-squares regression."""

    def __init__(self, data_dir):
        rows = load(data_dir, "feature_rows")
        features = to_finite_or_nan(
            [[row[f"feat_{index}"] for index in range(13)] for row in rows]
        )
        feature_min = np.fmin.reduce(features)
        feature_max = np.fmax.reduce(features)
        self.used = np.flatnonzero(feature_min < feature_max)
        self.low, self.high = feature_min[self.used], feature_max[self.used]

        targets = {row["row_id"]: row["label"] for row in load(data_dir, "target_rows")}
        design_matrix = self.design(features)
        labels = to_finite_or_nan([targets.get(row["row_id"]) for row in rows])
        is_valid = np.isfinite(design_matrix.sum(axis=1) + labels)
        self.ids = np.array([row["row_id"] for row in rows])[is_valid]
        self.examples = design_matrix[is_valid]
        self.labels = labels[is_valid]

    def design(self, features):
        return np.column_stack(
            [
                (features[:, self.used] - self.low) / (self.high - self.low),
                np.ones(len(features)),
            ]
        )

    def fit(self, subset=slice(None)):
        return np.linalg.lstsq(self.examples[subset], self.labels[subset], rcond=1e-10)[
            0
        ]


def to_finite_or_nan(values):
    """Convert to a float array, replacing missing and infinite values with NaN."""
    array = np.array(values, dtype=float)
    return np.where(np.isfinite(array), array, np.nan)


def r2_and_median(labels, predictions):
    residuals = labels - predictions
    return 1 - (residuals**2).sum() / (
        (labels - labels.mean()) ** 2
    ).sum(), np.median(np.abs(residuals))
