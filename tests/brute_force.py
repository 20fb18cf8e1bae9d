"""Single-machine reference implementations of computations that cannot be expressed in SQL."""

import csv
import io
import math
import re
from collections import Counter
from email import message_from_bytes, policy

import numpy as np

from lurewatch import lexicon

# Match from the scheme up to the first whitespace or character that is invalid in a URL.
URL_PATTERN = re.compile(r'https?://[^\s<>"{}|\\^`\[\]]+')

# Parse headers as unstructured text to preserve the original formatting of addresses and dates.
_UNSTRUCTURED_HEADER = policy.default.header_factory["subject"]


def without_tags(html: str) -> str:
    replacements = {
        r"<script[^>]*>.*?</script>|<style[^>]*>.*?</style>": "",
        r"<br\s*/?>": "\n",
        r"<[^>]+>": "",
    }
    for pattern, replacement in replacements.items():
        html = re.sub(f"(?is){pattern}", replacement, html)
    return html


def parse_message(raw: bytes) -> dict:
    """Parse raw bytes into a mail record using the standard library's email parser."""
    message = message_from_bytes(raw, policy=policy.default)
    raw_headers = {
        name.lower(): value for name, value in reversed(list(message.raw_items()))
    }
    headers = {
        name: str(_UNSTRUCTURED_HEADER(name, re.sub("\r?\n", "", value)))
        for name, value in raw_headers.items()
    }
    parts = list(message.walk()) if message.is_multipart() else []
    text_parts = [
        (
            part.get_content_subtype(),
            part.get_payload(decode=True).decode(errors="ignore"),
        )
        for part in parts
        if part.get_content_type() in ("text/plain", "text/html")
        and part.get_payload(decode=True)
    ]
    single_part = (
        []
        if parts
        else [("single", message.get_payload(decode=True).decode(errors="ignore"))]
    )
    source, text = [*single_part, *text_parts, ("none", "")][0]
    body = without_tags(text) if source == "html" else text
    return {
        "sender": headers.get("from", ""),
        "reply_to": headers.get("reply-to"),
        "return_path": headers.get("return-path"),
        "subject": headers.get("subject"),
        "date_header": headers.get("date"),
        "body_source": source,
        "body_text": body,
        "links": URL_PATTERN.findall(body),
        "attachments": [
            {"filename": part.get_filename(), "mime_type": part.get_content_type()}
            for part in parts
            if part.get_filename()
            and "attachment" in (part["content-disposition"] or "")
        ],
        "html_parts": [text for subtype, text in text_parts if subtype == "html"],
        "has_headers": bool(headers),
        "defects": {type(defect).__name__ for defect in message.defects},
    }


def split_mbox(content: bytes | None) -> list[str]:
    first, *rest = (content or b"").decode(errors="ignore").split("\nFrom ")
    return list(filter(str.strip, [first, *(f"From {chunk}" for chunk in rest)]))


def evaluate_heuristic_factors(
    subject: str | None, body: str, links: list[str]
) -> dict[str, bool]:
    text = f"{subject or ''} {body}".lower()
    matches = {
        kind: [t for t in terms if t in text]
        for kind, terms in lexicon.DICTIONARIES.items()
    }
    identity = matches["identity"][:1]
    action = matches["action"][:1]
    fields = [identity, matches["urgency"], matches["authority"], links, action]
    return {
        factor.name: any(
            term in value.lower() for term in factor.terms for value in values
        )
        for factor, values in zip(lexicon.FACTORS, fields, strict=True)
    }


def score_factors(factors: dict[str, bool]) -> dict:
    """Return each factor's contribution, the total score and the risk band."""
    contributions = {
        name: weight * factors[name]
        for name, weight in lexicon.STANDARD_WEIGHTS.items()
    }
    score = sum(contributions.values())
    band = ["MINIMAL", "LOW", "MEDIUM", "HIGH"][
        sum(score >= threshold for threshold in (1, 40, 70))
    ]
    return {**contributions, "score": score, "band": band}


def score_text(text: str) -> int:
    return score_factors(evaluate_heuristic_factors("", text, []))["score"]


def parse_csv_records(content: str | None) -> list[dict] | None:
    """Parse a labelled file with the `csv` module. Return None if a required column is missing."""
    csv.field_size_limit(2**30)
    stream = io.StringIO(
        (content or "").removeprefix("\N{BYTE ORDER MARK}"), newline=""
    )
    header, *rows = list(filter(None, csv.reader(stream))) or [[]]
    if not {"text", "label"} <= set(header):
        return None
    records = []
    for row_no, row in enumerate(rows, start=1):
        fields = dict(zip(header, row, strict=False))
        text = fields.get("text") or None
        subtype = fields.get("subtype") or None
        label = {"0": 0, "1": 1}.get(fields.get("label", "").strip(" "))
        errors = {
            "extra_fields": len(row) > len(header),
            "no_text": text is None,
            "bad_label": label is None,
        }
        status = next((name for name, failed in errors.items() if failed), "ok")
        records.append(
            dict(row_no=row_no, text=text, label=label, subtype=subtype, status=status)
        )
    return records


def filter_valid_rows(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["text"] is not None and row["label"] in (0, 1)]


def compute_metrics(labels: list[int], predictions: list[bool]) -> dict:
    confusion_matrix = Counter(zip(labels, map(int, predictions), strict=True))
    tp = confusion_matrix[1, 1]
    fp = confusion_matrix[0, 1]
    fn = confusion_matrix[1, 0]
    return {
        "precision": tp / max(tp + fp, 1),
        "recall": tp / max(tp + fn, 1),
        "f1": 2 * tp / max(2 * tp + fp + fn, 1),
    }


def predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(features @ weights[:-1] + weights[-1])))


def fit_logistic_regression(
    features: np.ndarray, labels: list[int], penalty: float = 1.0
) -> np.ndarray:
    """Fit to convergence with Newton's method. Return the coefficients, then the intercept."""
    design = np.column_stack([features, np.ones(len(labels))])
    ridge = np.append(np.full(features.shape[1], penalty), 0)
    weights, step = np.zeros(len(ridge)), np.ones(1)
    while abs(step).max() > 1e-8:
        p = predict_probabilities(features, weights)
        hessian = (design.T * (p * (1 - p))) @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, design.T @ (p - labels) + ridge * weights)
        weights -= step
    return weights


class ReferenceBaseline:
    """TF-IDF and logistic regression on dense matrices."""

    def __init__(self, train: list[dict], penalty: float = 1.0):
        bags = [self.bag(row["text"]) for row in train]
        term_counts = Counter(term for bag in bags for term in bag.elements())
        doc_freq = Counter(term for bag in bags for term in bag)
        self.terms = sorted(term_counts, key=lambda term: (-term_counts[term], term))[
            :1000
        ]
        self.idf = [
            math.log((1 + len(bags)) / (1 + doc_freq[t])) + 1 for t in self.terms
        ]
        self.weights = fit_logistic_regression(
            self.vectors(train), [row["label"] for row in train], penalty
        )

    @staticmethod
    def bag(text: str) -> Counter:
        return Counter(re.findall(r"\w\w+", text.lower()))

    def vectors(self, rows: list[dict]) -> np.ndarray:
        counts = [
            [bag[term] for term in self.terms]
            for bag in (self.bag(r["text"]) for r in rows)
        ]
        tfidf = np.reshape(counts, (len(rows), len(self.terms))) * self.idf
        return tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True).clip(min=1e-300)

    def predict(self, rows: list[dict]) -> list[float]:
        return predict_probabilities(self.vectors(rows), self.weights).tolist()
