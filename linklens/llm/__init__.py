"""Operations for preparing language-model training data: deduplication, cleaning, formatting, tokenising."""
