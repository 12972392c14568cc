"""Relational building blocks: dwell sums and top stations, word counts, person reports, the merge store."""
