"""Multiple imputation by chained equations (MICE) with predictive mean matching.

Method: van Buuren (2018), Flexible Imputation of Missing Data, sections 3.4 and 4.5.

A chain is a sequence of ``steps``. Each step refits one column on the current values of the others and re-imputes its
missing values from the exact nearest ``donors`` in the whole table. ``chains`` runs the steps over the table's
``shards``. For large tables, the shards stay in place in batches (``lots``), and only records that pass a pre-filter
(``screen``) are shuffled to range partitions (``ranges``) for matching. ``passes`` implements the per-batch task logic.
"""
