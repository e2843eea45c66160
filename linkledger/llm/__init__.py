"""Operations for preparing text corpora: deduplication, archives, search, filtering and mixing."""
