"""A worked example that is small enough to check by hand. Minimum support is 0.3, or 3 lines."""

SUPPORT = 0.3
TRANSACTIONS = [
    "1 2 3",
    "1 2 3",
    "1 2 3 4",
    "1 2",
    "1 2 4",
    "1 3",
    "1 4",
    "1 5",
    "2 3",
    "2",
]
USERS = ["1", "2", "3", "4", "1 2", "2 1 1 99", "1 2 3", "1 2 3 4", "5", "", "2 3"]
EXPECTED_RECOMMENDATIONS = ["2", "1", "1", "1", "3", "3", "4", "0", "0", "0", "1"]
ITEMSET_LINES = ["1", "2", "2 1", "3", "3 1", "3 2", "3 2 1", "4", "4 1"]
COUNTED_LINES = [
    "1[8]",
    "2 1[5]",
    "2[7]",
    "3 1[4]",
    "3 2 1[3]",
    "3 2[4]",
    "3[5]",
    "4 1[3]",
    "4[3]",
]
