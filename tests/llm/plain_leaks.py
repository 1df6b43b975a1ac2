"""Brute-force leak detection: compare every benchmark item with every document at every offset.

Multi-token slot values are limited to those in the first four variants of the synthetic questions.
"""

import re
from collections import defaultdict
from functools import cache
from itertools import combinations

from basketloom.llm import word_lists

TOKEN_PATTERN = r"\d+|[^\W\d]+|[$£]"
TERM_PATTERN = rf"Mary Jane|Mr\. Lee|Li Wei|Dr\. Quill|twenty-five|two hundred(?: and six)?|{TOKEN_PATTERN}"
NUMBER_WORDS = word_lists.SMALL_NUMBERS | word_lists.TENS


def normalize_term(term):
    first = re.match(TOKEN_PATTERN, term)[0]
    if first.isdigit() or first.lower() in NUMBER_WORDS:
        return "<number>"
    if first.lower() in word_lists.UNITS | word_lists.CURRENCY_SIGNS:
        return "<unit>"
    is_name = (
        first.istitle()
        and len(first) > 1
        and first.lower() not in word_lists.STOP_WORDS
    )
    return "<name>" if is_name else first.lower()


@cache
def terms_of(text):
    """Return parallel lists of each term's normalized form, value and token span."""
    forms, values, spans = [], [], []
    for term in re.findall(TERM_PATTERN, re.sub(r"([$£])(\d+)", r"\2\1", text)):
        tokens = re.findall(TOKEN_PATTERN, term.lower())
        start = spans[-1].stop if spans else 0
        forms.append(normalize_term(term))
        values.append(" ".join(tokens))
        spans.append(range(start, start + len(tokens)))
    return forms, values, spans


@cache
def windows_of(text, length, as_written):
    """Index the start positions of a text's sliding windows by match key."""
    forms = re.findall(TOKEN_PATTERN, text.lower()) if as_written else terms_of(text)[0]
    fixed = [n for n, form in enumerate(forms) if not form.startswith("<")]
    starts_by_key = defaultdict(list)
    for start in range(len(forms) - length + 1):
        window = tuple(forms[start : start + length])
        n_fixed = sum(start <= n < start + length for n in fixed)
        if n_fixed == 0:
            for n in [n for n in fixed if n < start][-1:] + [
                n for n in fixed if n > start
            ][:1]:
                starts_by_key[window, forms[n], n - start].append(start)
        elif as_written or n_fixed < length:
            starts_by_key[window].append(start)
    return starts_by_key


def matches(item, doc, length, as_written):
    """Return ``(item span, document span)`` for each pair of matching windows."""
    left, right = (windows_of(text, length, as_written) for text in (item, doc))
    starts = [
        (a, b)
        for key in left.keys() & right.keys()
        for a in left[key]
        for b in right[key]
    ]
    return [(range(a, a + length), range(b, b + length)) for a, b in starts]


def substitutions_are_consistent(substitutions):
    def is_equivalent(form, a, b):
        return (
            a == b
            or form == "<name>"
            and (f" {a} " in f" {b} " or f" {b} " in f" {a} ")
        )

    return all(
        (old_a != old_b or is_equivalent(form, new_a, new_b))
        and (form != "<name>" or new_a != new_b or is_equivalent(form, old_a, old_b))
        for (form, old_a, new_a), (_, old_b, new_b) in combinations(substitutions, 2)
    )


@cache
def match(doc, item):
    """Return ``(matched_tokens, match_kind)``, or None if the document does not match the item."""
    tokens = re.findall(TOKEN_PATTERN, item)
    verbatim = matches(item, doc, min(8, len(tokens)), as_written=True)
    item_hits, doc_hits = (
        {n for pair in verbatim for n in pair[side]} for side in (0, 1)
    )
    n_verbatim = len(item_hits)

    capitalized = {
        n
        for n, token in enumerate(tokens)
        if normalize_term(token) == "<name>" or token == "A"
    }
    _, doc_values, doc_spans = terms_of(doc)
    for variant, anchors in [
        (item, set(range(len(tokens)))),
        (item.lower(), capitalized),
    ]:
        forms, values, spans = terms_of(variant)
        alignments = defaultdict(set)
        for item_window, doc_window in matches(
            variant, doc, min(8, len(forms)), as_written=False
        ):
            if any(anchors.intersection(spans[n]) for n in item_window):
                alignments[doc_window.start - item_window.start].update(
                    zip(item_window, doc_window)
                )
        for aligned in alignments.values():
            slots = [
                (forms[a], values[a], doc_values[b])
                for a, b in aligned
                if forms[a][0] == "<"
            ]
            if 2 * (len(aligned) - len(slots)) >= min(
                8, len(tokens)
            ) and substitutions_are_consistent(slots):
                item_hits.update(n for a, _ in aligned for n in spans[a])
                doc_hits.update(n for _, b in aligned for n in doc_spans[b])

    if len(item_hits) < min(13, len(tokens)) or len(doc_hits) < min(
        13, len(terms_of(item)[0])
    ):
        return None
    kind = "verbatim" if n_verbatim == len(item_hits) else "reparameterised"
    return min(len(item_hits), len(doc_hits)), kind


def reference_matches(docs, items):
    """Return ``(doc index, item index, matched_tokens, match_kind)`` for each matching pair."""
    pairs = (
        (d, i, match(doc, item))
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
    )
    return [(d, i, *result) for d, i, result in pairs if result]
