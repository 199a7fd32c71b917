"""DataFrame-to-DataFrame transformations.

The operators share these column conventions:

* baskets and profiles store their set in ``items``; a basket may have a positive ``weight``
* itemsets have ``items`` and ``freq``
* rules have ``antecedent``, ``consequent`` and ``confidence``

A set is an array of integers or strings without nulls or duplicates, as produced by
``distinct_items``. Itemsets and antecedents are also sorted ascending, as produced by ``item_set``,
so that they can be join keys. Where an operator takes ``by``, each group of those columns is
processed independently, and rows with a null grouping key belong to no group.
"""
