"""Operations on text corpora: deduplication, filtering, packing and sharding of documents."""
