"""Operations for building language-model training data: duplicates, scoring, privacy, packing, mixing."""
