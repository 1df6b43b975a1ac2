"""DataFrame-in, DataFrame-out building blocks.

Shared conventions:

* *Baskets* have an ``items`` column: an unordered array that may contain duplicates. Items are
  compared and returned as strings, and null items are ignored.
* *Itemsets* have ``items`` as a sorted array of distinct items, and a support count ``freq``.
* *Rules* have a sorted ``antecedent`` array, one ``consequent`` and a ``confidence``.
* ``by`` lists non-null columns that partition the input into independent groups, such as stores.
"""
