"""The click pipeline and ledger operators, DataFrame in, DataFrame out."""
