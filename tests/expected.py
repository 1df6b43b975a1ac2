"""Brute-force expected results of each deterministic query for a data directory."""

import math
from collections import Counter, defaultdict, namedtuple
from datetime import timedelta
from functools import cache, cached_property
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow.parquet as pq

from tests import brute_force as bf
from tests.brute_force import text


def next_month(month):
    return (month + timedelta(days=31)).replace(day=1)


def week_start(day):
    return day - timedelta(days=day.weekday())


def mine_till_itemsets(baskets):
    return bf.mine_frequent_itemsets(baskets, bf.exact_min_count(0.02, len(baskets)))


def symmetrize_pairs(pair_counts):
    return [
        (*pair, n) for (a, b), n in pair_counts.items() for pair in ((a, b), (b, a))
    ]


class Inputs:
    """Input tables of a data directory and cached intermediate results shared across queries."""

    def __init__(self, data_dir):
        self.folder = str(data_dir)
        self.table = cache(self._read)

    def _read(self, name):
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        rows = map(namedtuple("Row", table.column_names), *table.to_pydict().values())
        return sorted(rows, key=lambda row: row[0])

    def lines(self, name):
        return [row.line for row in self.table(name)]

    def scans(self, *required):
        distinct = dict.fromkeys(self.table("basket_scans"))
        return [
            s
            for s in distinct
            if all(getattr(s, column) is not None for column in required)
        ]

    @cached_property
    def transactions(self):
        return {
            row.txn_id: bf.tokens(row.line) for row in self.table("transaction_lines")
        }

    @cached_property
    def baskets(self):
        return list(self.transactions.values())

    @cached_property
    def holders(self):
        return bf.ItemBitmapIndex(self.baskets)

    @cached_property
    def users(self):
        return {row.user_id: bf.tokens(row.line) for row in self.table("user_lines")}

    @cached_property
    def picks(self):
        picks = (row for row in self.table("user_picks") if row.item is not None)
        by_user = bf.group_by_key(picks, lambda row: row.user_id)
        return {user: {row.item for row in rows} for user, rows in by_user.items()}

    @cached_property
    def watched(self):
        sets = {
            row.watch_id: set(bf.tokens(row.line))
            for row in self.table("watched_itemsets")
        }
        return {watch_id: items for watch_id, items in sets.items() if items != {""}}

    @cached_property
    def categories(self):
        return {row.item: row.category for row in self.table("item_catalog")}

    @cached_property
    def model(self):
        return bf.itemsets(self.baskets)

    @cached_property
    def ranks(self):
        return bf.ranks(self.model)

    @cached_property
    def kept(self):
        return bf.prune(bf.rules(self.model))

    @cached_property
    def user_matches(self):
        return dict(zip(self.users, bf.matches(list(self.users.values()), self.kept)))

    def user_answers(self, rules, marker="0"):
        return dict(
            zip(self.users, bf.answers(list(self.users.values()), rules, marker))
        )

    def known(self, basket):
        return frozenset(item for item in basket if item in self.ranks)

    def line_of(self, items):
        return " ".join(sorted(items, key=self.ranks.get, reverse=True))

    @cached_property
    def weighted(self):
        return Counter(
            known for known in map(self.known, self.baskets) if len(known) > 1
        )

    @cached_property
    def saved_dictionary(self):
        return bf.dictionary(
            self.lines("saved_item_ranks"), self.lines("saved_item_list")
        )

    @cached_property
    def saved(self):
        return bf.parse_saved_model(self.lines("saved_itemsets"), self.saved_dictionary)

    @cached_property
    def saved_kept(self):
        return bf.prune(bf.rules(self.saved))

    @cached_property
    def line_pairs(self):
        return bf.count_pairs(self.baskets)

    @cached_property
    def till(self):
        groups = bf.group_by_key(
            self.scans("basket_id", "item"), lambda scan: scan.basket_id
        )
        return {
            basket: [scan.item for scan in groups[basket]] for basket in sorted(groups)
        }

    @cached_property
    def till_pairs(self):
        return bf.count_pairs(self.till.values())

    @cached_property
    def stores(self):
        stores = defaultdict(lambda: defaultdict(set))
        for scan in self.scans("store_id", "basket_id", "item"):
            stores[scan.store_id][scan.basket_id].add(scan.item)
        return stores

    def by_period(self, get_periods):
        """Group till baskets by each period ``get_periods`` returns for their first scan date."""
        valid_scans = self.scans("basket_id", "item", "scanned_at")
        groups = defaultdict(list)
        for scans in bf.group_by_key(valid_scans, lambda scan: scan.basket_id).values():
            for period in get_periods(min(scan.scanned_at for scan in scans).date()):
                groups[period].append({scan.item for scan in scans})
        return dict(groups)

    @cached_property
    def months(self):
        return self.by_period(lambda day: [day.replace(day=1)])

    @cached_property
    def visits(self):
        """Each shopper's visits as ``(paid_at, items)``, ordered by payment time."""
        paid = [
            c
            for c in self.table("basket_checkouts")
            if None not in c and c[0] in self.till
        ]
        by_shopper = bf.group_by_key(
            sorted(paid, key=lambda c: c.paid_at), lambda c: c.shopper_id
        )
        return {
            shopper: [(c.paid_at, set(self.till[c.basket_id])) for c in checkouts]
            for shopper, checkouts in by_shopper.items()
        }


class ExpectedResults(Inputs):
    """Reference queries: each public method gives the expected rows of the same-named query."""

    def mine_and_recommend_files(self):
        return [(line_no, item) for line_no, (_, item) in enumerate(self.recommend())]

    write_recommendations = mine_and_recommend_files

    def repair_saved_model(self):
        ranks, valid = self.saved_dictionary, {}
        items = sorted(ranks, key=lambda item: (ranks[item], bf.item_sort_key(item)))
        for itemset, freq in sorted(
            self.saved.items(), key=lambda entry: len(entry[0])
        ):
            if len(itemset) == 1 or all(
                valid.get(itemset - {item}, 0) >= freq for item in itemset
            ):
                valid[itemset] = freq
        entries = (
            f"{' '.join(sorted(s, key=items.index)[::-1])}[{n}]"
            for s, n in valid.items()
        )
        files = {
            "FreqItems": items,
            "ItemsToRank": [f"{item} {rank}" for rank, item in enumerate(items)],
            "freqItemset": sorted(entries),
        }
        return [
            (name, *row) for name, lines in files.items() for row in enumerate(lines)
        ]

    def retrain_and_promote_model(self):
        eval_users = [user for user in self.users if user in self.picks]
        rules = {"saved": self.saved_kept, "new": self.kept}
        recs = {
            model: self.user_answers(pruned, marker=None)
            for model, pruned in rules.items()
        }
        hits = {
            m: {u for u in eval_users if recs[m][u][0] in self.picks[u]} for m in rules
        }
        winner = "new" if len(hits["new"]) > len(hits["saved"]) else "saved"
        for model, other_model in (("saved", "new"), ("new", "saved")):
            n_answered = sum(recs[model][user][0] is not None for user in eval_users)
            n_hits = len(hits[model]), len(hits[model] - hits[other_model])
            yield model, len(rules[model]), len(
                eval_users
            ), n_answered, *n_hits, model == winner

    def resume_stopped_run(self):
        yield from (("freqItemset", *row) for row in self.write_itemsets())
        yield from (("recommends", *row) for row in self.mine_and_recommend_files())

    def recommend_from_saved_model(self):
        return enumerate(
            item for item, _ in self.user_answers(self.saved_kept).values()
        )

    def write_itemsets(self):
        return enumerate(sorted(map(self.line_of, self.model)))

    def write_counted_itemsets(self):
        return enumerate(
            sorted(f"{self.line_of(items)}[{n}]" for items, n in self.model.items())
        )

    def save_and_reload_model(self):
        return [
            (text(items), self._ranks_of(items), n) for items, n in self.model.items()
        ]

    def read_transactions(self):
        return [
            (" ".join(basket), len(basket), len(set(basket))) for basket in self.baskets
        ]

    def read_user_baskets(self):
        return enumerate(map(" ".join, self.users.values()))

    def read_item_dictionary(self):
        return self.saved_dictionary.items()

    def read_counted_itemsets(self):
        return self._sized(self.saved)

    def export_scans_as_transactions(self):
        return enumerate(map(" ".join, self.till.values()))

    def tokenize_baskets(self):
        return [
            (user, *token)
            for user, line in self.users.items()
            for token in enumerate(line)
        ]

    def validate_input_lines(self):
        checks = {
            "blank": lambda line, tokens: tokens == [""],
            "repeated_token": lambda line, tokens: len(set(tokens)) < len(tokens),
            "not_integer": lambda line, tokens: any(
                t and not bf.is_integer(t, 32) for t in tokens
            ),
            "marker_token": lambda line, tokens: "0" in tokens,
            "uneven_spacing": lambda line, tokens: line != " ".join(tokens),
        }
        for source, name in (
            ("transactions", "transaction_lines"),
            ("users", "user_lines"),
        ):
            for issue, has_issue in checks.items():
                ids = [
                    key
                    for key, line in self.table(name)
                    if has_issue(line, bf.tokens(line))
                ]
                yield source, issue, len(ids), min(ids, default=None)

    def basket_size_quantiles(self):
        for source, lines in (
            ("transactions", self.baskets),
            ("users", self.users.values()),
        ):
            sizes = sorted(len(set(line)) for line in lines)
            for per_mille in (250, 500, 750, 900, 990, 999) if sizes else ():
                yield source, per_mille, sizes[
                    (per_mille * len(sizes) - 1) // 1000
                ], len(sizes)

    def ingest_scans(self):
        def get_day_and_status(scan):
            statuses = (
                ("no_basket", scan.basket_id is None),
                ("no_item", scan.item is None),
                ("no_time", scan.scanned_at is None),
                ("unlisted_item", scan.item not in self.categories),
                ("accepted", True),
            )
            return scan.uploaded_at.date(), next(
                name for name, applies in statuses if applies
            )

        groups = bf.group_by_key(self.table("basket_scans"), get_day_and_status)
        return [(*key, len(set(scans)), len(scans)) for key, scans in groups.items()]

    def support_threshold(self):
        return [(len(self.baskets), math.ceil(0.092 * len(self.baskets)))]

    def frequent_items(self):
        return [row[:2] for row in self.rank_items()]

    def rank_items(self):
        return [
            (item, self.model[frozenset([item])], rank)
            for item, rank in self.ranks.items()
        ]

    def encode_baskets(self):
        for txn_id, basket in self.transactions.items():
            yield txn_id, self._ranks_of(self.known(basket)), len(self.known(basket))

    def compact_baskets(self):
        return self._sized(self.weighted)

    def item_postings(self):
        for item in self.ranks:
            if weights := [
                weight for items, weight in self.weighted.items() if item in items
            ]:
                yield item, len(weights), sum(weights), max(weights)

    def frequent_itemsets(self):
        return self._sized(self.model)

    stream_frequent_itemsets = frequent_itemsets

    def decode_itemsets(self):
        return [(self.line_of(items), freq) for items, freq in self.model.items()]

    def low_support_itemsets(self):
        threshold = bf.min_count(0.04, len(self.baskets))
        return self._sized(bf.mine_frequent_itemsets(self.baskets, threshold))

    def frequent_pairs(self):
        threshold = bf.min_count(0.005, len(self.baskets))
        return [(*pair, n) for pair, n in self.line_pairs.items() if n >= threshold]

    def candidate_itemsets(self):
        for items in bf.candidates(self.model):
            yield text(items), len(items), self.holders.count(
                items
            ), items in self.model

    def count_support(self):
        for watch_id, items in self.watched.items():
            freq = self.holders.count(items)
            yield watch_id, len(items), freq, freq >= 0.092 * len(self.baskets)

    def mining_summary(self):
        candidates = Counter(map(len, bf.candidates(self.model)))
        candidates[1] = len(bf.count_item_occurrences(self.baskets))
        itemsets = Counter(map(len, self.model))
        rules, retained_rules = (
            Counter(len(antecedent) + 1 for antecedent, _ in rule_set)
            for rule_set in (bf.rules(self.model), self.kept)
        )
        return [
            (k, candidates[k], itemsets[k], rules[k], retained_rules[k])
            for k in candidates
        ]

    def support_sweep(self):
        n = len(self.baskets)
        for per_mille in (50, 70, 92, 150, 300):
            model = bf.itemsets(self.baskets, per_mille / 1000)
            rules = bf.prune(bf.rules(model))
            answered = sum(
                item is not None for item, _ in self.user_answers(rules, None).values()
            )
            sizes = len(model), max(map(len, model), default=0), len(rules)
            yield per_mille, n, math.ceil(per_mille / 1000 * n), *sizes, answered

    def closed_and_maximal_itemsets(self):
        model = bf.mine_frequent_itemsets(
            self.baskets, bf.min_count(0.092, len(self.baskets))
        )
        for items, freq in model.items():
            superset_freqs = [n for other, n in model.items() if items < other]
            if freq not in superset_freqs:
                yield text(items), len(items), freq, not superset_freqs

    def top_k_itemsets(self, k=5_000):
        threshold, candidates = len(self.baskets) + 1, []
        while threshold > 1 and len(candidates) < k:
            threshold = threshold * 9 // 10
            itemsets = self._sized(bf.mine_frequent_itemsets(self.baskets, threshold))
            candidates = [row for row in itemsets if row[1] >= 3]
        candidates.sort(key=lambda row: (-row[2], row[1], row[0]))
        return [(rank, *row) for rank, row in enumerate(candidates[:k], 1)]

    def basket_outlier_scores(self):
        n_sets = Counter()
        freq_sums = Counter()
        total = sum(self.model.values()) or 1
        for items, freq in self.model.items():
            for position in bf.members(self.holders.of(items)):
                n_sets[position] += 1
                freq_sums[position] += freq
        return [
            (txn, n_sets[i], freq_sums[i] / total)
            for i, txn in enumerate(self.transactions)
        ]

    def covering_itemsets(self):
        coverage = {
            items: self.holders.of(items) for items in self.model if len(items) >= 3
        }
        covered = 0
        for pick_no in range(1, 11):
            gains = {
                items: (bitmap & ~covered).bit_count()
                for items, bitmap in coverage.items()
            }
            if not any(gains.values()):
                return
            best = min(
                gains, key=lambda items: (-gains[items], -len(items), text(items))
            )
            covered |= coverage[best]
            yield pick_no, text(best), gains[best], covered.bit_count()

    def audit_saved_model(self):
        for items, freq in self.saved.items():
            for subset in filter(None, (items - {item} for item in items)):
                if subset not in self.saved:
                    yield text(items), text(subset), "missing_subset", freq, None
                elif freq > self.saved[subset]:
                    yield text(items), text(
                        subset
                    ), "count_above_subset", freq, self.saved[subset]

    def association_rules(self):
        for (antecedent, item), confidence in bf.rules(self.model).items():
            yield text(antecedent), item, self.model[antecedent | {item}], confidence

    def prune_rules(self):
        return [
            (text(rule[0]), *rule[1:]) for rule in bf.sort_rules_by_priority(self.kept)
        ]

    def order_rules(self):
        return [(rule_no, *rule) for rule_no, rule in enumerate(self.prune_rules())]

    def shrink_served_rules(self):
        sorted_rules = bf.sort_rules_by_priority(self.kept)
        usage = Counter(
            matches[0][:2] for matches in self.user_matches.values() if matches
        )
        n_serving = 0
        for rule_no, (antecedent, item, confidence) in enumerate(sorted_rules):
            closure, prior_rules = set(antecedent), sorted_rules[:rule_no]
            while added := {
                c for a, c, _ in prior_rules if a <= closure and c not in closure
            }:
                closure |= added
            serving_no = None if item in closure else n_serving
            n_serving += item not in closure
            yield rule_no, text(antecedent), item, confidence, serving_no, usage[
                antecedent, item
            ]

    def rule_measures(self):
        n = len(self.baskets)
        for antecedent, item in bf.rules(self.model):
            a, c, b = map(self.holders.count, (antecedent, [item], antecedent | {item}))
            lift = b * n / (a * c)
            leverage = (b * n - a * c) / n**2
            conviction = a * (n - c) / (n * (a - b)) if a != b else None
            yield text(antecedent), item, b / n, b / a, lift, leverage, conviction

    def bundle_rules(self):
        for items, freq in self.model.items():
            for size in range(1, len(items) - 1):
                for lhs in map(frozenset, combinations(items, size)):
                    if 5 * freq >= 3 * self.model[lhs]:
                        yield text(lhs), text(items - lhs), freq, freq / self.model[lhs]

    def rare_item_rules(self):
        n = len(self.baskets)
        counts = bf.count_baskets_per_item(self.baskets)
        for a, c, freq in symmetrize_pairs(self.line_pairs):
            if (
                freq >= 5
                and 2 * freq >= counts[a]
                and freq * n >= 10 * counts[a] * counts[c]
            ):
                yield a, c, freq, freq / counts[a], freq * n / (counts[a] * counts[c])

    def substitute_pairs(self):
        n = len(self.baskets)
        counts = bf.count_baskets_per_item(self.baskets)
        popular = sorted(
            item for item, cnt in counts.items() if 92 * n <= 1000 * cnt < 1000 * n
        )
        for pair in combinations(popular, 2):
            a = counts[pair[0]]
            c = counts[pair[1]]
            freq = self.holders.count(pair)
            chi_square = n * (freq * n - a * c) ** 2 / (a * c * (n - a) * (n - c))
            if freq * n < a * c and chi_square >= 3.841:
                yield *pair, freq, freq * n / (a * c), chi_square

    def approx_similar_items(self):
        counts = bf.count_baskets_per_item(self.baskets)
        for (a, b), intersection in self.line_pairs.items():
            union = counts[a] + counts[b] - intersection
            if min(counts[a], counts[b]) >= 5 and 10 * intersection >= 3 * union:
                yield a, b, intersection / union

    def backtest_saved_rules(self):
        for (lhs, item), confidence in self.saved_kept.items():
            lhs_freq = self.holders.count(lhs)
            freq = self.holders.count(lhs | {item})
            yield text(lhs), item, confidence, lhs_freq, freq, (
                freq / lhs_freq if lhs_freq else None
            )

    def model_drift(self):
        for rule in self.saved_kept | self.kept:
            saved = self.saved_kept.get(rule)
            new = self.kept.get(rule)
            status = "added" if saved is None else "dropped" if new is None else "kept"
            yield text(rule[0]), rule[1], saved, new, status

    def recommend(self):
        return [row[:2] for row in self.expand_recommendations()]

    def expand_recommendations(self):
        return [(user, *rec) for user, rec in self.user_answers(self.kept).items()]

    def recommend_top_n(self):
        for user, matches in self.user_matches.items():
            by_item = list(bf.group_by_key(matches, lambda rule: rule[1]).values())
            yield from (
                (user, rank, *rules[0][1:]) for rank, rules in enumerate(by_item[:5], 1)
            )

    def recommend_in_stock(self):
        available = {row.item for row in self.table("item_catalog") if row.in_stock}
        for user, matches in self.user_matches.items():
            candidates = [(item, "rule") for _, item, _ in matches]
            candidates += [
                (item, "popular") for item in self.ranks if item not in self.users[user]
            ]
            yield user, *next(
                (c for c in candidates if c[0] in available), ("0", "none")
            )

    def recommend_held_out_orders(self):
        orders = {
            key: [
                str(row.l_partkey % 10 + 1) for row in rows if row.l_partkey is not None
            ]
            for key, rows in bf.group_by_key(
                self.table("lineitem"), lambda row: row.l_orderkey
            ).items()
        }
        model = bf.itemsets([items for key, items in orders.items() if key % 5], 0.002)
        held_out = [key for key in orders if key % 5 == 0]
        recs = bf.answers([orders[key] for key in held_out], bf.prune(bf.rules(model)))
        return [(key, item) for key, (item, _) in zip(held_out, recs)]

    def match_rules(self):
        for user, matches in self.user_matches.items():
            for item, rules in bf.group_by_key(matches, lambda rule: rule[1]).items():
                yield user, item, len(rules), rules[0][2], max(
                    len(rule[0]) for rule in rules
                )

    def distinct_user_baskets(self):
        return [row[:2] for row in self.best_rule()]

    def best_rule(self):
        groups = Counter(filter(None, map(self.known, self.users.values())))
        for (items, n_users), matches in zip(
            groups.items(), bf.matches(list(groups), self.kept)
        ):
            rule = (
                (text(matches[0][0]), *matches[0][1:])
                if matches
                else (None, None, None)
            )
            yield text(items), n_users, *rule

    def cold_start_users(self):
        return [
            (u, len(set(line)), "0")
            for u, line in self.users.items()
            if not self.known(line)
        ]

    def complete_baskets(self):
        confident_rules = {
            (antecedent, item): confidence
            for (antecedent, item), confidence in self.kept.items()
            if 5 * self.model[antecedent | {item}] >= 4 * self.model[antecedent]
        }
        baskets = [set(line) for line in self.users.values()]
        for round_no in count(1):
            matches = bf.matches(baskets, confident_rules)
            if not any(matches):
                return
            for user, basket, rules in zip(self.users, baskets, matches):
                for item in {rule[1] for rule in rules}:
                    basket.add(item)
                    yield user, item, round_no

    def bundle_audiences(self):
        user_index = bf.ItemBitmapIndex(list(self.users.values()))
        for watch_id, items in self.watched.items():
            for item in items if len(items) > 1 else ():
                if n_users := user_index.count(items - {item}) - user_index.count(
                    items
                ):
                    yield watch_id, item, n_users

    def evaluate_recommendations(self):
        outcomes = defaultdict(list)
        for user, (item, _) in self.user_answers(self.kept, None).items():
            if picked := self.picks.get(user):
                known = self.known(self.users[user])
                baseline = next(
                    (other for other in self.ranks if other not in known), None
                )
                outcome = 1, item is not None, item in picked, baseline in picked
                outcomes[len(known)].append(outcome)
        return [(n_known, *map(sum, zip(*rows))) for n_known, rows in outcomes.items()]

    def cross_validate_recommender(self):
        for fold in range(5):
            train = [line for txn, line in self.transactions.items() if txn % 5 != fold]
            held_out = [
                line for txn, line in self.transactions.items() if txn % 5 == fold
            ]
            test = [line for line in held_out if len(set(line)) > 1]
            rules = bf.prune(bf.rules(bf.itemsets(train)))
            recs = bf.answers([set(line) - {line[-1]} for line in test], rules, None)
            answered = sum(item is not None for item, _ in recs)
            hits = sum(item == line[-1] for (item, _), line in zip(recs, test))
            yield fold, len(train), len(rules), len(test), answered, hits

    def pruning_effect(self):
        unpruned_recs = self.user_answers(bf.rules(self.model), None)
        for user, pruned_rec in self.user_answers(self.kept, None).items():
            if pruned_rec[0] != unpruned_recs[user][0]:
                yield user, *pruned_rec, *unpruned_recs[user]

    def mine_and_recommend_tables(self):
        baskets = list(self.till.values())
        recs = bf.answers(baskets, bf.prune(bf.rules(bf.itemsets(baskets, 0.01))))
        return [(basket_id, *rec) for basket_id, rec in zip(self.till, recs)]

    def itemsets_per_store(self):
        for store, baskets in self.stores.items():
            for items, freq in mine_till_itemsets(list(baskets.values())).items():
                yield store, text(items), freq, len(baskets)

    def recommend_per_store(self):
        for store, by_id in self.stores.items():
            baskets = list(by_id.values())
            recs = bf.answers(baskets, bf.prune(bf.rules(mine_till_itemsets(baskets))))
            yield from ((store, basket_id, *rec) for basket_id, rec in zip(by_id, recs))

    def taxonomy_itemsets(self):
        parent = {
            f"i:{i}": f"c:{name}"
            for i, name in self.categories.items()
            if name is not None
        }
        labelled = [{f"i:{item}" for item in basket} for basket in self.till.values()]
        baskets = [
            labels | {parent[x] for x in labels if x in parent} for labels in labelled
        ]
        itemsets = mine_till_itemsets(baskets).items()
        return self._sized(
            {s: n for s, n in itemsets if not any(parent.get(x) in s for x in s)}
        )

    def high_revenue_itemsets(self):
        amounts = defaultdict(Counter)
        for scan in self.scans("basket_id", "item", "amount_cents"):
            if scan.amount_cents > 0:
                amounts[scan.basket_id][scan.item] += scan.amount_cents
        total = sum(basket.total() for basket in amounts.values())

        def extend_prefix(prefix, baskets):
            extensions = (
                (i, b) for b in baskets for i in b if not prefix or i > prefix[-1]
            )
            for item, rows in bf.group_by_key(extensions, lambda row: row[0]).items():
                items, matching = [*prefix, item], [basket for _, basket in rows]
                if (
                    len(matching) >= 5
                    and 100 * sum(basket.total() for basket in matching) >= total
                ):
                    revenue = sum(
                        basket[member] for basket in matching for member in items
                    )
                    if 100 * revenue >= total:
                        yield text(items), len(matching), revenue
                    yield from extend_prefix(items, matching)

        return extend_prefix([], amounts.values())

    def emerging_itemsets(self):
        for prev_month, prev in self.months.items():
            curr = self.months.get(next_month(prev_month), [])
            prev_index = bf.ItemBitmapIndex(prev)
            for items, freq in mine_till_itemsets(curr).items():
                if freq * len(prev) >= 2 * prev_index.count(items) * len(curr):
                    yield next_month(prev_month), text(items), freq, prev_index.count(
                        items
                    )

    def replay_till_suggestions(self):
        valid_scans = self.scans("basket_id", "item", "scanned_at")
        states = defaultdict(list)
        for basket, scans in bf.group_by_key(
            valid_scans, lambda scan: scan.basket_id
        ).items():
            items = list(dict.fromkeys(scan.item for scan in scans))
            month = min(scan.scanned_at for scan in scans).date().replace(day=1)
            states[month] += [
                (items[: n + 1], basket, items) for n in range(len(items))
            ]
        for prev_month, prev_baskets in self.months.items():
            month, impressions = next_month(prev_month), defaultdict(list)
            rules = bf.prune(bf.rules(mine_till_itemsets(prev_baskets)))
            recs = bf.answers([state[0] for state in states[month]], rules, None)
            for (_, basket, items), (item, _) in zip(states[month], recs):
                impressions[item].append((basket, item in items))
            impressions.pop(None, None)
            for item, events in impressions.items():
                yield month, item, len(events), len(set(events)), sum(
                    hit for _, hit in set(events)
                )

    def purchase_sequences(self):
        histories = []
        for visits in self.visits.values():
            histories.append(defaultdict(list))
            for paid_at, items in visits:
                for item in items:
                    histories[-1][item].append(paid_at)
        sequences = bf.mine_sequences(
            histories, bf.exact_min_count(0.092, len(histories))
        )
        return [
            (" ".join(sequence), len(sequence), n) for sequence, n in sequences.items()
        ]

    def next_visit_rules(self):
        pairs = [
            (a, b)
            for visits in self.visits.values()
            for (_, a), (_, b) in pairwise(visits)
        ]
        antecedent_counts = bf.count_item_occurrences(earlier for earlier, _ in pairs)
        counts = Counter(
            (a, b) for earlier, later in pairs for a in earlier for b in later
        )
        for (a, b), n in counts.items():
            if n >= 5 and 5 * n >= antecedent_counts[a]:
                yield a, b, n, n / antecedent_counts[a]

    def bought_together(self):
        counts = bf.count_baskets_per_item(self.till.values())
        neighbors = defaultdict(list)
        for item, other, freq in symmetrize_pairs(self.till_pairs):
            if freq >= 2:
                neighbors[item].append(
                    (other, freq, freq / (counts[item] + counts[other] - freq))
                )
        for item, rows in neighbors.items():
            rows.sort(key=lambda row: (-row[2], row[0]))
            yield from ((item, rank, *row) for rank, row in enumerate(rows[:10], 1))

    def item_communities(self):
        counts = bf.count_baskets_per_item(self.till.values())
        pairs = self.till_pairs.items()
        edges = [
            (a, b)
            for (a, b), n in pairs
            if n >= 3 and 10 * n >= counts[a] + counts[b] - n
        ]
        return [
            (item, min(component), len(component))
            for item, component in bf.connected_components(edges).items()
        ]

    def item_centrality(self):
        if not self.till_pairs:
            return []
        sources, targets, weights = zip(*symmetrize_pairs(self.till_pairs))
        degrees = Counter(sources)
        index = {item: i for i, item in enumerate(degrees)}
        n = len(degrees)
        source, target = (
            np.array([index[item] for item in nodes]) for nodes in (sources, targets)
        )
        transition_probs = np.array(weights) / np.bincount(source, weights)[source]
        scores = np.full(n, 1 / n)
        for _ in range(220):
            scores = 0.15 / n + 0.85 * np.bincount(
                target, scores[source] * transition_probs
            )
        return zip(degrees, scores.tolist(), degrees.values())

    def merge_transaction_changes(self):
        rows = {row.txn_id: (row.line, None) for row in self.table("transaction_lines")}
        changes = self.table("transaction_changes")
        valid = [
            change
            for change in changes
            if None not in (change.txn_id, change.changed_at)
        ]
        for change in sorted(
            valid, key=lambda change: (change.changed_at, change.change_id)
        ):
            if change.change_kind == "delete":
                rows.pop(change.txn_id, None)
            elif change.change_kind == "upsert" and change.line is not None:
                rows[change.txn_id] = change.line, change.change_id
        return [(txn_id, *row) for txn_id, row in rows.items()]

    def update_itemsets_after_changes(self):
        merged = [bf.tokens(line) for _, line, _ in self.merge_transaction_changes()]
        new_model = bf.itemsets(merged)
        snapshots = [
            (bf.count_item_occurrences(lines), bf.ItemBitmapIndex(lines))
            for lines in (self.baskets, merged)
        ]
        for items in self.model | new_model:
            counts = (
                item_counts[min(items)] if len(items) == 1 else index.count(items)
                for item_counts, index in snapshots
            )
            in_old = items in self.model
            in_new = items in new_model
            yield text(items), *counts, (
                "added" if not in_old else "kept" if in_new else "dropped"
            )

    def upsert_recommendations(self):
        served = self.user_answers(self.saved_kept, None)
        for user, (item, _) in self.user_answers(self.kept, None).items():
            previous = served[user][0]
            if item is not None:
                change = "unchanged" if previous == item else "updated"
                yield user, item, previous, "inserted" if previous is None else change

    def upsert_daily_pair_counts(self):
        for day, baskets in self.by_period(lambda day: [day]).items():
            yield from (
                (day, *pair, n) for pair, n in bf.count_pairs(baskets).items() if n >= 2
            )

    def rule_history(self):
        periods = defaultdict(list)
        for month, baskets in sorted(self.months.items()):
            counts = bf.count_baskets_per_item(baskets)
            threshold = bf.exact_min_count(0.02, len(baskets))
            for a, b, n in symmetrize_pairs(bf.count_pairs(baskets)):
                if n >= threshold and 2 * n >= counts[a]:
                    runs = periods[a, b]
                    start, _, freq = (
                        runs.pop() if runs and runs[-1][1] == month else (month, 0, 0)
                    )
                    runs.append((start, next_month(month), freq + n))
        for rule, runs in periods.items():
            for start, end, freq in runs:
                yield *rule, start, end if end <= max(self.months) else None, freq

    def stream_recommend(self):
        return [
            (user, *rec) for user, rec in self.user_answers(self.saved_kept).items()
        ]

    def stream_daily_item_counts(self):
        valid_scans = self.scans("item", "scanned_at")
        groups = bf.group_by_key(
            valid_scans, lambda scan: (scan.scanned_at.date(), scan.item)
        )
        for key, scans in groups.items():
            n_late = sum(
                scan.uploaded_at - scan.scanned_at > timedelta(hours=1)
                for scan in scans
            )
            yield *key, len(scans), n_late

    def stream_basket_suggestions(self):
        recs = bf.answers(list(self.till.values()), self.saved_kept)
        for (basket_id, items), (item, _) in zip(self.till.items(), recs):
            yield basket_id, len(set(items)), item

    def stream_sliding_pairs(self):
        windows = self.by_period(
            lambda day: [week_start(day) - timedelta(weeks=n) for n in range(4)]
        )
        for start, baskets in windows.items():
            threshold = bf.exact_min_count(0.02, len(baskets))
            for pair, freq in bf.count_pairs(baskets).items():
                if freq >= threshold:
                    yield start, *pair, freq, len(baskets)

    def stream_watched_support(self):
        for week, baskets in self.by_period(lambda day: [week_start(day)]).items():
            index = bf.ItemBitmapIndex(baskets)
            for watch_id, items in self.watched.items():
                yield watch_id, week, index.count(items), index.count(items) / len(
                    baskets
                )

    def stream_shopper_items(self):
        paid = {c.basket_id: c for c in self.table("basket_checkouts") if None not in c}
        matched = defaultdict(set)
        for scan in self.scans("item", "scanned_at"):
            checkout = paid.get(scan.basket_id)
            if (
                checkout
                and 0 <= (checkout.paid_at - scan.scanned_at).total_seconds() <= 30 * 60
            ):
                matched[checkout.shopper_id, scan.item].add(checkout)
        return [
            (*key, len(cs), max(c.paid_at for c in cs).date())
            for key, cs in matched.items()
        ]

    def _ranks_of(self, items):
        return " ".join(map(str, sorted(self.ranks[item] for item in items)))

    @staticmethod
    def _sized(counts):
        return [(text(items), len(items), freq) for items, freq in counts.items()]
