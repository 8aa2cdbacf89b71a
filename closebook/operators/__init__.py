"""Relational building blocks: size-checked broadcasts, the line dictionary, totals rows,
first rows per key and range-partitioned numbering, running counts and neighbors."""
