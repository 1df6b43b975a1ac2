"""Pure-Python reference implementations used to verify the library. Not designed to scale."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

TRIM_CHARS = "".join(map(chr, range(33)))


def tokens(line):
    return re.split(r"[\t-\r ]+", line.strip(TRIM_CHARS))


def text(items):
    return " ".join(sorted(items))


def is_integer(token, bits):
    limit = 2 ** (bits - 1)
    return (
        re.fullmatch(r"[+-]?[0-9]+", token) is not None and -limit <= int(token) < limit
    )


def item_sort_key(item):
    return (0, int(item), item) if is_integer(item, 64) else (1, 0, item)


def min_count(support, n_baskets):
    return max(1, math.ceil(support * n_baskets))


def exact_min_count(support, n_baskets, floor=5):
    return max(floor, math.ceil(Fraction(str(support)) * n_baskets))


class ItemBitmapIndex:
    """Maps each item to an integer bitmap of the baskets that contain it."""

    def __init__(self, baskets):
        positions_by_item = defaultdict(set)
        for position, basket in enumerate(baskets):
            for item in basket:
                positions_by_item[item].add(position)
        self.everyone = (1 << len(baskets)) - 1
        self.bits = {
            item: sum(1 << i for i in positions)
            for item, positions in positions_by_item.items()
        }

    def of(self, items):
        bitmap = self.everyone
        for item in items:
            bitmap &= self.bits.get(item, 0)
        return bitmap

    def count(self, items):
        return self.of(items).bit_count()


def members(bitmap):
    return [match.start() for match in re.finditer("1", bin(bitmap)[:1:-1])]


def mine_frequent_itemsets(baskets, threshold):
    """Return ``{itemset: basket count}`` for itemsets found in at least ``threshold`` baskets."""
    index = ItemBitmapIndex(baskets)
    itemset_counts = {}

    def extend(prefix, bitmap, items):
        frequent_items = [
            item
            for item in items
            if (bitmap & index.bits[item]).bit_count() >= threshold
        ]
        for position, item in enumerate(frequent_items):
            intersection = bitmap & index.bits[item]
            itemset_counts[prefix | {item}] = intersection.bit_count()
            extend(prefix | {item}, intersection, frequent_items[position + 1 :])

    extend(frozenset(), index.everyone, list(index.bits))
    return itemset_counts


def count_item_occurrences(baskets):
    return Counter(item for basket in baskets for item in basket)


def itemsets(baskets, support=0.092):
    """Frequent sets in which single items count occurrences and larger sets count baskets."""
    threshold = min_count(support, len(baskets))
    singletons = {
        frozenset([item]): n
        for item, n in count_item_occurrences(baskets).items()
        if n >= threshold
    }
    return mine_frequent_itemsets(baskets, threshold) | singletons


def ranks(model):
    counts = {
        item: freq for items, freq in model.items() if len(items) == 1 for item in items
    }
    sorted_items = sorted(counts, key=lambda item: (-counts[item], item_sort_key(item)))
    return {item: rank for rank, item in enumerate(sorted_items)}


def candidates(model):
    items = set().union(*model)
    supersets = {itemset | {item} for itemset in model for item in items - itemset}
    return {
        items for items in supersets if all(items - {item} in model for item in items)
    }


def rules(model):
    """Return association rules as ``{(antecedent, consequent): confidence}``."""
    return {
        (items - {item}, item): freq / model[items - {item}]
        for items, freq in model.items()
        for item in items
        if items - {item} in model
    }


def prune(all_rules):
    retained_rules = {}
    min_antecedent_size = min(
        (len(antecedent) for antecedent, _ in all_rules), default=0
    )
    for rule in sorted(all_rules, key=lambda rule: len(rule[0])):
        antecedent, consequent = rule
        parent_confidences = [
            retained_rules.get((antecedent - {item}, consequent), math.inf)
            for item in antecedent
        ]
        if (
            len(antecedent) == min_antecedent_size
            or max(parent_confidences) < all_rules[rule]
        ):
            retained_rules[rule] = all_rules[rule]
    return retained_rules


def sort_rules_by_priority(rule_set):
    """Return ``(antecedent, consequent, confidence)`` tuples, highest priority first."""
    rule_tuples = [(*rule, confidence) for rule, confidence in rule_set.items()]
    return sorted(
        rule_tuples, key=lambda rule: (-rule[2], item_sort_key(rule[1]), text(rule[0]))
    )


def matches(baskets, rule_set):
    """Return the matching rules for each basket, in priority order."""
    index = ItemBitmapIndex(baskets)
    rules_by_basket = [[] for _ in baskets]
    for rule in sort_rules_by_priority(rule_set):
        for position in members(index.of(rule[0]) & ~index.of([rule[1]])):
            rules_by_basket[position].append(rule)
    return rules_by_basket


def answers(baskets, rule_set, marker="0"):
    """Return each basket's top ``(item, confidence)``, or ``(marker, None)`` if no rule matches."""
    return [
        matched[0][1:] if matched else (marker, None)
        for matched in matches(baskets, rule_set)
    ]


def count_pairs(baskets):
    return Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )


def count_baskets_per_item(baskets):
    return count_item_occurrences(map(set, baskets))


def dictionary(rank_lines, item_lines):
    parsed = filter(
        None, (re.fullmatch(r"([^ ]*) ([0-9]{1,9})", line) for line in rank_lines)
    )
    return {match[1]: int(match[2]) for match in parsed if match[1] in item_lines}


def parse_saved_model(itemset_lines, known_items):
    model = {}
    for line in itemset_lines:
        match = re.fullmatch(r"(.*)\[([0-9]{1,18})\]", line, re.DOTALL)
        if match and int(match[2]) > 0 and set(match[1].split(" ")) <= set(known_items):
            model.setdefault(frozenset(match[1].split(" ")), int(match[2]))
    return model


def mine_sequences(histories, threshold):
    """Mine sequential patterns of two or more items shared by at least ``threshold`` shoppers.

    ``histories`` has one ``{item: ascending times}`` mapping per shopper.
    """
    sequence_counts = {}

    def extend(prefix, projected_db):
        projections = defaultdict(list)
        for history, end_time in projected_db:
            for item, times in history.items():
                next_time = next(
                    (time for time in times if end_time is None or time > end_time),
                    None,
                )
                if next_time is not None:
                    projections[item].append((history, next_time))
        for item, projection in projections.items():
            if len(projection) >= threshold:
                sequence_counts[(*prefix, item)] = len(projection)
                extend((*prefix, item), projection)

    extend((), [(history, None) for history in histories])
    return {sequence: n for sequence, n in sequence_counts.items() if len(sequence) > 1}


def connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups
