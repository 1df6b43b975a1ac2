"""Reference URL filter: rule matching and n-gram counts in plain Python, calibration in NumPy."""

import math
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np


def fit_reference_log_ratio(examples, order=5):
    """Fit Witten-Bell models on ``(host, address, rejected)`` and return a log-ratio scorer."""

    def extract_ngrams(address):
        padded = "^" * (order - 1) + re.sub("[1-9]", "0", address.lower()) + "$"
        return [
            (padded[n - order + 1 : n], padded[n])
            for n in range(order - 1, len(padded))
        ]

    ngram_counts = defaultdict(Counter)
    for _, address, rejected in examples:
        for context, char in extract_ngrams(address):
            for skip in range(order):
                ngram_counts[rejected, context[skip:]][char] += 1

    def compute_log_prob(rejected, context, char):
        prob = 1 / 61
        for counts in (
            ngram_counts[rejected, context[skip:]] for skip in reversed(range(order))
        ):
            if counts.total() >= 3:
                prob = (counts[char] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        return math.log(prob)

    return lambda address: float(
        np.mean(
            [
                compute_log_prob(True, *ngram) - compute_log_prob(False, *ngram)
                for ngram in extract_ngrams(address)
            ]
        )
    )


def fit_reference_calibration(scored):
    """Fit Platt scaling on ``(host, ratio, rejected)`` rows.

    Return a function that maps a log ratio to the log odds and their standard error.
    """
    page_counts = Counter((host, rejected) for host, _, rejected in scored)
    sizes = np.array([page_counts[host, rejected] for host, _, rejected in scored])
    weights = np.log2(1 + sizes) / sizes
    rejected = np.array([row[2] for row in scored])
    n_rejected = weights[rejected].sum()
    n_accepted = weights[~rejected].sum()
    targets = np.where(
        rejected, (n_rejected + 1) / (n_rejected + 2), 1 / (n_accepted + 2)
    )
    features, coefs = np.array(
        [(round(ratio, 2), 1) for _, ratio, _ in scored]
    ), np.zeros(2)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ coefs))
        covariance = np.linalg.inv(
            features.T * weights * probs * (1 - probs) @ features
        )
        coefs += covariance @ features.T @ (weights * (targets - probs))
    return lambda ratio: (
        coefs @ [ratio, 1],
        math.sqrt([ratio, 1] @ covariance @ [ratio, 1]),
    )


def reference_url_verdicts(urls, rules):
    """Map each id in ``{id: url}`` to its expected ``classify_urls`` columns, excluding the id."""
    pages = {}
    for page_id, url in urls.items():
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        host = host.lower()
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matches, key=lambda rule: len(rule.host + rule.path), default=None)
        pages[page_id] = host, path, host.rpartition(".")[0] + path, rule

    def get_fold(host):
        return crc32(host.encode()) % 4

    examples = [
        (h, address, r.verdict == "block") for h, _, address, r in pages.values() if r
    ]
    models = [
        fit_reference_log_ratio([row for row in examples if get_fold(row[0]) != n])
        for n in range(4)
    ]
    calibrate = fit_reference_calibration(
        [(h, models[get_fold(h)](address), label) for h, address, label in examples]
    )

    def classify_page(host, path, address, rule):
        ratio = models[get_fold(host)](address)
        log_odds, std_error = calibrate(ratio)
        if rule:
            outcome = rule.host + rule.path, rule.verdict, "rule"
        elif abs(log_odds) < 1.645 * std_error:
            outcome = None, "allow", "default"
        else:
            outcome = None, "block" if log_odds > 0 else "allow", "model"
        return [host, path, *outcome, ratio, 1 / (1 + math.exp(-log_odds))]

    return {page_id: classify_page(*page) for page_id, page in pages.items()}
