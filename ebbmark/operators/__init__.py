"""Pure DataFrame-to-DataFrame operators. None of them writes to the warehouse.

Operators handle bounded and unbounded groups differently.

Bounded groups: facts have one row per series and date, so a single series, or each of an economy's
few signal series, has at most 366 rows a year regardless of table size. Ordinary window functions
over these groups are safe.

Unbounded groups: the vintages of an observation, the responses of a series, the runs or series of an economy
and the series of a category. These groups are only aggregated, reduced to their top N rows before the
shuffle, joined (where adaptive query execution splits skewed keys), or passed to :mod:`ebbmark.operators.skew`.
"""
